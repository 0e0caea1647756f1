"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import mixed
from quarry.llm.tables import load, packed, unpacked

#: Lengths of the character n-grams that are counted.
ORDERS = (1, 2, 3)
#: Slots that n-grams are hashed to.
SLOTS = 1 << 16
#: Labelled texts learned from, for each language: a sample by hash, of about this many.
TEXTS_PER_LANGUAGE = 1500
#: Characters scored at once.
PIECE = 1 << 18

UNDETERMINED = "und"


def ngram_slots(text: str) -> np.ndarray:
    """Slot of every character n-gram of the lower-cased text, all orders together."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    found = []
    for n in ORDERS:
        key = np.full(max(0, len(codes) - n + 1), n, dtype=np.uint64)
        for i in range(n):
            key = key * np.uint64(0x110001) + codes[i:i + len(key)]
        found.append((mixed(key) & np.uint64(SLOTS - 1)).astype(np.int32))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``log_prob[slot, k]``: log probability of a slot in ``languages[k]``; ``prior``: of each language."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The most probable language and its posterior probability; every character counts."""
        total = self.prior.copy()
        overlap = max(ORDERS) - 1
        for at in range(0, max(1, len(text)), PIECE):
            counts = np.bincount(ngram_slots(text[max(0, at - overlap):at + PIECE]), minlength=SLOTS)
            used = np.flatnonzero(counts)
            total += counts[used] @ self.log_prob[used]
        weights = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(weights[best] / weights.sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language: a hash sample of about ``texts_per_language`` each.

    Counts are summed in Spark; the driver gets at most one row per language and slot.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((SLOTS, 1)), np.zeros(1))
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))))
    drawn = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for at in range(0, len(text), PIECE):
                    slots = np.bincount(ngram_slots(text[at:at + PIECE]), minlength=SLOTS)
                    sums[lang] = sums[lang] + slots if lang in sums else slots
        for lang, slots in sums.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "slot": used, "n": slots[used]})

    counted = (drawn.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot")
               .agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((SLOTS, len(languages)), 0.1)
    counts[counted["slot"], np.searchsorted(languages, counted["lang"])] += counted["n"]
    log_prob = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, log_prob, np.full(len(languages), -np.log(len(languages))))


def language_of(spark: SparkSession, model: LanguageModel, text_col: str = "text") -> Column:
    """Struct column ``(lang, score)``: the most probable language of a text and its probability.

    Texts that are null or hold no letter get ``und`` with score 0.  Of equally probable languages
    the first in alphabetical order is taken.
    """
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shipped.value.predict(t.as_py()) if t.is_valid else (UNDETERMINED, 0.0) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict(F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of the same names are replaced."""
    found = packed(docs).withColumn("found", language_of(docs.sparkSession, model, f"row.`{text_col}`"))
    return unpacked(found.select("row", F.col("found.lang").alias("lang_pred"), "found.score"), "lang_pred", "score")


def in_a_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Rows whose text has letters and one language that is more probable than all others together."""
    return docs.filter(language_of(docs.sparkSession, model)["score"] >= least)


def id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """The id's fixed fold: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def training_part(docs: DataFrame) -> DataFrame:
    """Rows that the language model may learn from; remainder 1 of 3 is held out."""
    return docs.filter(id_remainder(3) != 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, with the third that was not learned from marked."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), train(training_part(docs)))
    return found.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")
