"""Property checks of the learned models on the stored tables and on planted data."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.operators.neural import MLPWeights, Variant, fit_mlp, held_out_classes, local_adam, loss_and_grads
from quarry.plans import contest, sales
from tests.conftest import data_dir

SF = "sf0.01"


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.standard_normal((7, 3)), rng.integers(0, 3, 7)
    w = MLPWeights(rng.standard_normal((3, 4)), rng.standard_normal(4), rng.standard_normal((4, 3)), rng.standard_normal(3))
    _, grads = loss_and_grads(w, x, y, alpha=0.5)
    eps = 1e-6
    for k, arr in enumerate(w.flat()):
        it = np.nditer(arr, flags=["multi_index"])
        for _ in it:
            i = it.multi_index
            old = arr[i]
            arr[i] = old + eps
            up, _ = loss_and_grads(w, x, y, 0.5)
            arr[i] = old - eps
            down, _ = loss_and_grads(w, x, y, 0.5)
            arr[i] = old
            assert (up - down) / (2 * eps) == pytest.approx(grads[k][i], rel=1e-4, abs=1e-7)


def test_local_training_takes_adam_steps_in_single_precision():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(50, 3)), rng.integers(0, 3, 50)
    start = [rng.normal(size=shape) for shape in ((3, 7), (7,), (7, 3), (3,))]
    trained = local_adam(MLPWeights(*start), x, y, 0.5, 3, 20, 0.01, np.random.default_rng(9)).flat()
    want, order = [a.copy() for a in start], np.random.default_rng(9)
    mean, square, t = [0.0] * 4, [0.0] * 4, 0
    for _ in range(3):
        rows = order.permutation(50)
        for first in range(0, 50, 20):
            part, t = rows[first:first + 20], t + 1
            for i, g in enumerate(loss_and_grads(MLPWeights(*want), x[part], y[part], 0.5)[1]):
                mean[i], square[i] = 0.9 * mean[i] + 0.1 * g, 0.999 * square[i] + 0.001 * g * g
                want[i] = want[i] - 0.01 * mean[i] / (1 - 0.9 ** t) / (np.sqrt(square[i] / (1 - 0.999 ** t)) + 1e-8)
    assert all(a.dtype == np.float32 for a in trained)
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(trained, want))


def test_mlp_learns_xor(spark):
    rng = np.random.default_rng(1)
    pts = rng.uniform(-1, 1, (800, 2))
    labels = ((pts[:, 0] > 0) ^ (pts[:, 1] > 0)).astype(int)
    df = spark.createDataFrame([(i, [float(a), float(b)], int(c)) for i, ((a, b), c) in enumerate(zip(pts, labels))],
                               "k long, features array<double>, label int")
    model = fit_mlp(df, hidden=32, alpha=1e-4, rounds=20, local_epochs=10, learning_rate=0.01, seed=3)
    pred = model.predict(df, "k").join(df, "k")
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_larger_penalty_shrinks_weights(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 4))
    y = (x[:, 0] > 0).astype(int)
    df = spark.createDataFrame([(i, r.tolist(), int(c)) for i, (r, c) in enumerate(zip(x, y))],
                               "k long, features array<double>, label int")
    small = fit_mlp(df, hidden=16, alpha=1e-4, rounds=5, seed=1).weights
    big = fit_mlp(df, hidden=16, alpha=500.0, rounds=5, seed=1).weights
    assert np.sum(big.w1 ** 2) < np.sum(small.w1 ** 2)


def test_projection_has_zero_mean_on_train(spark):
    proj = contest.contest_pca_projection(spark, data_dir(SF)).where("set = 'train'").toPandas()
    m = np.vstack(proj.components.to_numpy())
    assert np.allclose(m.mean(axis=0), 0.0, atol=1e-9)


def test_submission_keeps_template_order_and_classes(spark, scratch_dir):
    d = data_dir(SF)
    out = contest.contest_classify_submit(spark, d, output=f"{scratch_dir}/submission").collect()
    template = pq.read_table(f"{d}/contest_template.parquet").to_pandas()
    assert [r["row_id"] for r in out] == template.row_id.tolist()
    classes = set(pq.read_table(f"{d}/contest_train.parquet").to_pandas().Label)
    assert {r["Label"] for r in out} <= classes
    with open(next(__import__("glob").iglob(f"{scratch_dir}/submission/part-*"))) as fh:
        assert fh.readline().strip() == "row_id,Label"


def test_unrelated_target_is_not_predictable(spark):
    # Every combination occurs equally often, so the other attributes say nothing about the target.
    rows = [(i, g, p, q) for i, (g, p, q, _) in enumerate(
        product("AB", [f"p{k}" for k in range(6)], [f"q{k}" for k in range(6)], range(12)))]
    df = spark.createDataFrame(rows, "Rank long, Genre string, Platform string, Publisher string")
    score = sales.score_target(df, "Genre", "A", keep_siblings=False).first()["accuracy"]
    assert 0.35 < score < 0.65


def test_predictability_ranks_by_accuracy(spark):
    rows = sales.attribute_predictability(spark, data_dir(SF)).orderBy("position").collect()
    assert [r["position"] for r in rows] == [1, 2, 3]
    assert [r["accuracy"] for r in rows] == sorted((r["accuracy"] for r in rows), reverse=True)
    one = sales.sales_decision_tree(spark, data_dir(SF), "Genre", "Action").first()["accuracy"]
    assert {r["target_column"]: r["accuracy"] for r in rows}["Genre"] == one


def test_template_of_several_files_keeps_its_order(spark, tmp_path):
    for name, ids in (("a", [5, 3]), ("b", range(100, 3000)), ("c", [1, 9, 2])):  # Spark reads the large one first
        pq.write_table(pa.table({"row_id": pa.array(ids, pa.int64()), "Label": pa.array([0] * len(ids), pa.int32())}),
                       tmp_path / f"{name}.parquet")
    template = contest.read_in_order(spark.read.parquet(str(tmp_path)))
    guesses = template.select("row_id", F.lit(7).alias("Label"))
    got = [r["row_id"] for r in contest.submission(template, guesses).collect()]
    assert got == [5, 3, *range(100, 3000), 1, 9, 2]


def test_confusion_matrix_agrees_with_the_folds(spark):
    d = data_dir("sf0.001")
    cells = contest.contest_confusion_matrix(spark, d).toPandas()
    folds = contest.contest_cross_validate(spark, d).toPandas()
    assert folds.mean_accuracy.iloc[0] >= 0.7
    train = pq.read_table(f"{d}/contest_train.parquet").to_pandas()
    assert len(cells) == train.Label.nunique() ** 2 and cells.rows.sum() == len(train) == folds.test_rows.sum()
    assert cells.groupby("actual").rows.sum().to_dict() == train.Label.value_counts().to_dict()
    right = cells[cells.actual == cells.predicted].rows.sum()
    assert math.isclose(right, (folds.test_rows * folds.accuracy).sum())


def test_sibling_indicators_change_the_score(spark):
    imputed = sales.impute_sales(spark.read.parquet(f"{data_dir(SF)}/game_sales.parquet"))
    with_sib = sales.score_target(imputed, "Genre", "Action", keep_siblings=True).first()["accuracy"]
    without = sales.score_target(imputed, "Genre", "Action", keep_siblings=False).first()["accuracy"]
    assert with_sib != without


def test_split_sizes_follow_the_sample(spark):
    d = data_dir(SF)
    split = sales.sales_train_test_split(spark, d).toPandas()
    sample = sales.sales_undersample(spark, d).toPandas()
    assert sorted(split.Rank) == sorted(sample.Rank)
    assert split.is_test.sum() == math.ceil(0.3 * len(split))
    assert sample.label.sum() * 2 == len(sample)


def test_model_selection_ranks_settings(spark):
    d = data_dir("sf0.01")
    got = contest.contest_model_selection(spark, d, [(0.69, 0.5), (1, 0.5), (1, 5000.0)]).orderBy("position").collect()
    assert [r["position"] for r in got] == [1, 2, 3]
    assert all(a["mean_accuracy"] >= b["mean_accuracy"] >= b["lowest_accuracy"] for a, b in zip(got, got[1:]))
    scores = {(r["variance"], r["alpha"]): r["mean_accuracy"] for r in got}
    assert scores[0.69, 0.5] >= 0.7 and scores[1, 0.5] > scores[1, 5000.0]


def test_variants_never_learn_from_their_own_fold(spark):
    # The label of fold 0 contradicts the other folds, so a model that has not seen it gets all of it wrong.
    rows = [(i, [float(i % 2), 1.0 - i % 2], (i + (i % 3 == 0)) % 2, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int, fold int")
    found = held_out_classes(df, [Variant(0, 1e-3)], "id", hidden=16, rounds=4, learning_rate=0.02, rows_per_part=120)
    assert found.count() == 100 and found.where("actual = predicted").count() == 0
