"""Token totals by source, language and tokenizer, maintained from changes.

A store holds batches. Committing one looks up what earlier batches said about
the same documents, and adds the difference as signed amounts: a new document
counts up, a deleted one down, a revised count by what it changed. Totals are
the sum of all amounts, so nothing is counted twice or read again.

    changes/<attempt>   the batch's documents, for later batches to look up
    amounts/<attempt>   its signed amounts, one row per group
    commits/<attempt>   that the attempt counts for its batch, written last

A batch that runs again after its commit changes nothing, and what a failed
attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_cover.llm.byte_bpe import encode_parts, load_encoding, shared_file

GROUP = ["source", "lang", "tokenizer"]
CHANGE = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """The token count of every whole text, as changes (doc_id, source, lang,
    tokenizer, n_tokens); a null text counts 0."""
    find = shared_file(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(find())
        for batch in batches:
            counts = [
                sum(map(len, encode_parts(text.as_py() or "", encoding)))
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                [field.split()[0] for field in CHANGE.split(", ")],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, CHANGE)


class TokenTotals:
    """A store of totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> list[tuple[str, str, int]]:
        """(batch, attempt, number) of all committed batches, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/commits")
        if not path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
            return []
        rows = self.spark.read.schema("batch string, attempt string, number long").option(
            "recursiveFileLookup", "true"
        ).parquet(f"{self.folder}/commits").collect()
        once = {row.batch: tuple(row) for row in sorted(rows, key=lambda row: row.attempt, reverse=True)}
        return sorted(once.values(), key=lambda row: row[2])

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes; False if it was committed before.

        A row holds a document's new count under a tokenizer, or null to
        delete it. Of several rows for one document and tokenizer the largest
        count holds. Rows without a doc_id are left out; deleting an unknown
        document changes nothing; null sources and languages form groups.
        """
        commits = self._commits()
        if any(batch == name for name, _, _ in commits):
            return False
        attempt, number = uuid.uuid4().hex, len(commits)
        key = ["doc_id", "tokenizer"]
        new = changes.filter("doc_id IS NOT NULL").groupBy(*key).agg(
            F.max(F.struct("n_tokens", "source", "lang")).alias("row")
        ).select(*key, "row.*", F.lit(number).cast("long").alias("number"))
        new.write.parquet(f"{self.folder}/changes/{attempt}")
        new = self.spark.read.parquet(f"{self.folder}/changes/{attempt}")
        amounts = new.select(*GROUP, "n_tokens", F.lit(1).alias("sign"))
        if commits:
            before = self.spark.read.parquet(*[f"{self.folder}/changes/{x}" for _, x, _ in commits])
            before = before.join(new.select(*key), key, "left_semi").groupBy(*key).agg(
                F.max_by(F.struct("n_tokens", "source", "lang"), "number").alias("row")
            ).select(*key, "row.*")
            amounts = amounts.unionByName(before.select(*GROUP, "n_tokens", F.lit(-1).alias("sign")))
        amounts.filter("n_tokens IS NOT NULL").groupBy(*GROUP).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
        ).write.parquet(f"{self.folder}/amounts/{attempt}")
        # Rows show once the write has ended, and a retry writes elsewhere.
        self.spark.createDataFrame([(batch, attempt, number)], "batch string, attempt string, number long").coalesce(
            1
        ).write.parquet(f"{self.folder}/commits/{attempt}")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of all that is stored."""
        attempts = [attempt for _, attempt, _ in self._commits()]
        if not attempts:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
        amounts = self.spark.read.parquet(*[f"{self.folder}/amounts/{x}" for x in attempts])
        return amounts.groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        ).filter("documents != 0")
