"""A one-hidden-layer ReLU / softmax classifier with an L2 penalty, trained data-parallel on Spark.

Training is parameter averaging: every round, each partition of the (cached) training frame
starts from the current weights, runs a few epochs of mini-batch Adam on its own rows with NumPy
inside a ``mapInPandas`` task, and returns its weights and row count.  Partitions have a fixed number
of rows whatever the size of the table, so a task's memory is bounded and every size trains alike.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators._shipping import ship_by_value
from quarry.session import checkpoint_root

ship_by_value(__name__)


@dataclass
class MLPWeights:
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def flat(self) -> list[np.ndarray]:
        return [self.w1, self.b1, self.w2, self.b2]


def _init(d: int, hidden: int, classes: int, rng: np.random.Generator) -> MLPWeights:
    # Glorot-uniform initialisation, the usual choice for this architecture.
    b1 = np.sqrt(6.0 / (d + hidden))
    b2 = np.sqrt(6.0 / (hidden + classes))
    return MLPWeights(rng.uniform(-b1, b1, (d, hidden)), rng.uniform(-b1, b1, hidden),
                      rng.uniform(-b2, b2, (hidden, classes)), rng.uniform(-b2, b2, classes))


def _forward(w: MLPWeights, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.maximum(x @ w.w1 + w.b1, 0.0)
    z = h @ w.w2 + w.b2
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    return h, p


def _gradients(layers: list[np.ndarray], x: np.ndarray, truth: np.ndarray, alpha: float, into: list[np.ndarray],
               space: np.ndarray) -> np.ndarray:
    """Put the gradients of :func:`loss_and_grads` ``into`` arrays like ``layers``; returns the class probabilities.

    The hidden layer's biases are the last row of its weights, and ``x`` ends with a column of ones.  ``space`` is reused
    by all calls, since fresh arrays of this size cost more than the arithmetic on them.
    """
    first, second, bias = layers
    n = len(x)
    h, active, back = space[:, :n]
    np.matmul(x, first, out=h)
    np.copyto(active, h > 0)
    h *= active
    p = h @ second + bias
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    dz = (p - truth) / n
    np.matmul(h.T, dz, out=into[1])
    into[1] += alpha / n * second
    np.sum(dz, axis=0, out=into[2])
    np.matmul(dz, second.T, out=back)
    back *= active
    np.matmul(x.T, back, out=into[0])
    into[0][:-1] += alpha / n * first[:-1]
    return p


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def loss_and_grads(w: MLPWeights, x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy plus ``alpha / (2 n) * ||W||^2`` (weights only) and its gradients."""
    n = len(x)
    layers = [np.vstack([w.w1, w.b1]), w.w2, w.b2]
    grads = [np.empty_like(a) for a in layers]
    p = _gradients(layers, _with_ones(x), np.eye(len(w.b2))[y], alpha, grads, np.empty((3, n, len(w.b1))))
    loss = -np.log(np.clip(p[np.arange(n), y], 1e-300, None)).mean()
    loss += alpha / (2 * n) * (np.sum(w.w1 ** 2) + np.sum(w.w2 ** 2))
    return float(loss), [grads[0][:-1], grads[0][-1], grads[1], grads[2]]


def local_adam(w: MLPWeights, x: np.ndarray, y: np.ndarray, alpha: float, epochs: int, batch: int,
               lr: float, rng: np.random.Generator) -> MLPWeights:
    """Weights after ``epochs`` passes of mini-batch Adam over the rows, in single precision."""
    shapes = [(len(w.w1) + 1, len(w.b1)), w.w2.shape, w.b2.shape]
    cuts = np.cumsum([math.prod(shape) for shape in shapes])[:-1]

    def layers_of(values: np.ndarray) -> list[np.ndarray]:
        return [part.reshape(shape) for part, shape in zip(np.split(values, cuts), shapes)]

    params = np.concatenate([a.ravel() for a in w.flat()]).astype(np.float32)
    grads, step, m, v = (np.zeros_like(params) for _ in range(4))
    layers, into = layers_of(params), layers_of(grads)
    x, truth = _with_ones(x.astype(np.float32)), np.eye(len(w.b2), dtype=np.float32)[y]
    n, b1, b2, eps, t = len(x), 0.9, 0.999, 1e-8, 0
    space = np.empty((3, min(n, batch), len(w.b1)), np.float32)
    for _ in range(epochs):
        order = rng.permutation(n)
        for s in range(0, n, batch):
            rows = order[s:s + batch]
            _gradients(layers, x[rows], truth[rows], alpha, into, space)
            t += 1
            m *= b1
            m += np.multiply(grads, 1 - b1, out=step)
            v *= b2
            grads *= grads
            v += np.multiply(grads, 1 - b2, out=step)
            np.sqrt(np.divide(v, 1 - b2 ** t, out=step), out=step)
            step += eps
            params -= np.multiply(np.divide(m, step, out=step), lr / (1 - b1 ** t), out=step)
    return MLPWeights(layers[0][:-1], layers[0][-1], layers[1], layers[2])


def _pack(w: MLPWeights) -> bytes:
    return pickle.dumps(w.flat())


def _unpack(b: bytes) -> MLPWeights:
    return MLPWeights(*pickle.loads(b))


def _averaged(trained: pd.DataFrame) -> pd.DataFrame:
    """One row with the mean of several weight sets, each counted by its rows."""
    total = int(trained["n"].sum())
    mean = [sum(a * (n / total) for a, n in zip(arrays, trained["n"]))
            for arrays in zip(*(_unpack(bytes(w)).flat() for w in trained["w"]))]
    return pd.DataFrame({"part": trained["part"].iloc[:1], "n": [total], "w": [_pack(MLPWeights(*mean))]})


@dataclass
class MLPClassifierModel:
    weights: MLPWeights
    classes: list[int]

    def predict(self, df: DataFrame, key: str, features: str = "features", output: str = "prediction") -> DataFrame:
        """``(key, output)`` with the predicted original class label of every row."""
        packed = _pack(self.weights)
        classes = np.array(self.classes)

        def run(batches):
            w = _unpack(packed)
            for pdf in batches:
                if pdf.empty:
                    continue
                x = np.vstack(pdf[features].to_numpy()).astype(float)
                _, p = _forward(w, x)
                yield pd.DataFrame({key: pdf[key].to_numpy(), output: classes[np.argmax(p, axis=1)].astype(np.int32)})

        key_type = dict(df.dtypes)[key]
        return df.select(key, features).mapInPandas(run, f"{key} {key_type}, {output} int")


@dataclass
class Variant:
    """One of several classifiers trained together: its view of the features, its penalty and the fold it never sees.

    Features enter the network as ``(x - centre) @ loadings``; None leaves them as they are.
    """

    without: int
    alpha: float = 0.5
    centre: np.ndarray | None = None
    loadings: np.ndarray | None = None

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return x if self.loadings is None else (x - self.centre) @ self.loadings


def held_out_classes(df: DataFrame, variants: Sequence[Variant], key: str, features: str = "features",
                     label: str = "label", fold: str = "fold", hidden: int = 300, rounds: int = 12, local_epochs: int = 6,
                     batch: int = 200, learning_rate: float = 1e-3, seed: int = 0, rows_per_part: int = 1000) -> DataFrame:
    """Train all variants together, as :func:`fit_mlp` trains one, and let each classify the fold it never saw.

    A round is one job for all variants: each part of about ``rows_per_part`` rows trains a copy of every
    variant's weights, and copies are averaged by row count on the executors, in groups first.  A table of
    fewer parts than the cluster has cores is copied for shares of the variants, so that all cores work.
    Returns ``(variant, fold, actual, predicted)``, where ``variant`` is a place in ``variants``.
    """
    spark = df.sparkSession
    size = df.agg(F.count("*"), F.max(F.size(features))).first()
    classes = np.array(sorted(int(r[0]) for r in df.select(label).distinct().collect()))
    rng = np.random.default_rng(seed)
    widths = [size[1] if v.loadings is None else v.loadings.shape[1] for v in variants]
    start = {d: _init(d, hidden, len(classes), rng) for d in sorted(set(widths))}
    weights = [_pack(start[d]) for d in widths]
    parts = max(1, -(-size[0] // rows_per_part))
    shares = max(1, min(len(variants), spark.sparkContext.defaultParallelism // parts))
    groups = math.isqrt(parts - 1) + 1
    data = (df.select(F.col(features).alias("x"), F.col(label).alias("y"), F.col(fold).alias("fold"),
                      F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"),
                      F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
            .repartition(parts * shares, "part", "share").persist())

    def arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.vstack(pdf["x"].to_numpy()).astype(float), np.searchsorted(classes, pdf["y"].to_numpy()),
                pdf["fold"].to_numpy())

    def trainer(weights: list[bytes], step: int):
        def train(pdf: pd.DataFrame) -> pd.DataFrame:
            (x, y, folds), part, share = arrays(pdf), int(pdf["part"].iloc[0]), int(pdf["share"].iloc[0])
            out = []
            for i in range(share, len(variants), shares):
                seen = folds != variants[i].without
                if seen.any():
                    trained = local_adam(_unpack(weights[i]), variants[i].inputs(x[seen]), y[seen], variants[i].alpha,
                                         local_epochs, batch, learning_rate, np.random.default_rng([seed, step, part]))
                    out.append((i, part % groups, int(seen.sum()), _pack(trained)))
            return pd.DataFrame(out, columns=["variant", "part", "n", "w"])

        return train

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        return _averaged(pdf).assign(variant=pdf["variant"].iloc[0])[["variant", "part", "n", "w"]]

    def classify(pdf: pd.DataFrame) -> pd.DataFrame:
        (x, y, folds), share, out = arrays(pdf), int(pdf["share"].iloc[0]), []
        for i in range(share, len(variants), shares):
            held = folds == variants[i].without
            if held.any():
                found = _forward(_unpack(weights[i]), variants[i].inputs(x[held]))[1].argmax(axis=1)
                out.append(pd.DataFrame({"variant": i, "fold": folds[held], "actual": classes[y[held]],
                                         "predicted": classes[found]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["variant", "fold", "actual", "predicted"])

    schema = "variant int, part int, n long, w binary"
    for step in range(rounds):
        trained = data.groupBy("part", "share").applyInPandas(trainer(list(weights), step), schema)
        if groups > 1:
            trained = trained.groupBy("variant", "part").applyInPandas(average, schema)
            trained = trained.groupBy("variant").applyInPandas(average, schema)
        for i, copies in trained.toPandas().groupby("variant"):
            weights[i] = _averaged(copies)["w"].iloc[0]
    checkpoint_root(spark)
    found = data.groupBy("part", "share").applyInPandas(
        classify, "variant int, fold int, actual int, predicted int").checkpoint()
    data.unpersist()
    return found


def fit_mlp(df: DataFrame, features: str = "features", label: str = "label", hidden: int = 300,
            alpha: float = 0.5, rounds: int = 12, local_epochs: int = 6, batch: int = 200,
            learning_rate: float = 1e-3, seed: int = 0, rows_per_partition: int = 1000) -> MLPClassifierModel:
    """Fit the classifier on ``(features array<double>, label int)`` rows.

    Each round, every partition of about ``rows_per_partition`` rows trains its own copy of the
    weights, and the copies are averaged by row count: in groups on the executors first, so that the
    driver gets a number of weight sets that grows with the square root of the partitions only.
    """
    classes = sorted(int(r[0]) for r in df.select(label).distinct().collect())
    index = {c: i for i, c in enumerate(classes)}
    d = len(df.select(features).first()[0])
    rng = np.random.default_rng(seed)
    weights = _init(d, hidden, len(classes), rng)
    n_rows = df.count()
    parts = max(1, -(-n_rows // rows_per_partition))
    groups = math.isqrt(parts - 1) + 1
    data = df.select(F.col(features).alias("x"), F.col(label).alias("y")).repartition(parts).cache()
    try:
        for r in range(rounds):
            packed = _pack(weights)

            def run(batches, packed=packed, r=r):
                frames = [b for b in batches if not b.empty]
                if not frames:
                    return
                pdf = pd.concat(frames)
                x = np.vstack(pdf["x"].to_numpy()).astype(float)
                y = np.array([index[int(v)] for v in pdf["y"].to_numpy()])
                from pyspark import TaskContext

                part = TaskContext.get().partitionId() if TaskContext.get() else 0
                out = local_adam(_unpack(packed), x, y, alpha, local_epochs, batch, learning_rate,
                                 np.random.default_rng([seed, r, part]))
                yield pd.DataFrame({"part": [part % groups], "n": [len(y)], "w": [_pack(out)]})

            trained = data.mapInPandas(run, "part long, n long, w binary")
            if groups > 1:
                trained = trained.groupBy("part").applyInPandas(_averaged, "part long, n long, w binary")
            weights = _unpack(_averaged(pd.DataFrame([r.asDict() for r in trained.collect()]))["w"][0])
    finally:
        data.unpersist()
    return MLPClassifierModel(weights, classes)
