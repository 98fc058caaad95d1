"""Cross-document line deduplication using an incremental, LSM-style index of line hashes.

The index is a set of disjoint sorted runs. Each batch is anti-joined against every run with a
sort-merge join, and the remaining hashes become a new level-0 run. When a level reaches `fanout`
runs, they are compacted into one run at the next level, so a batch joins only a logarithmic number
of runs. All runs use the same bucketing, so joins never shuffle them. Hashes already in the index
are logged with their counts, which makes the result independent of how the corpus is batched.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    transform,
    unhex,
    when,
    zeroifnull,
)

from itemflow.llm.buckets import get_bucket_count, read_bucketed, write_bucketed
from itemflow.llm.documents import annotate_documents, document_key
from itemflow.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    indices,
    let,
    make_struct,
    split_lines,
)
from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize_and_coalesce, new_scratch_path
from itemflow.sources.filesystem import FileSystem

HASH_COLUMN = "line_hash"
_ENTRY_SCHEMA = f"{HASH_COLUMN} binary, n_docs bigint, keeper bigint"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    name: str = "lines",
) -> DataFrame:
    """Remove each line found in at least `min_docs` documents from all but the one with the largest id.

    Adds a struct with the remaining `text`, the original `n_lines` and `n_dropped`. See `hash_lines`
    for how lines are compared. The whole corpus is loaded into a new index in `batches` batches.

    Null or empty text counts as one empty line and is left unchanged, as are lines that repeat only
    within one document. Rows with the same id count as one document, and a null id sorts lowest.
    Texts may be any length. Empty input produces empty output.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark)
    hashed = hash_lines(docs, min_chars).withColumn(
        "batch", pmod(F.hash("key.doc_id"), lit(batches))
    )
    hashed.write.partitionBy("batch").parquet(f"{scratch_path}/lines")
    lines = spark.read.schema(hashed.schema).parquet(f"{scratch_path}/lines")
    index = LineIndex(spark, f"{scratch_path}/index")
    for batch in range(batches):
        index.add(lines.filter(col("batch") == batch))
    return drop_frequent_lines(docs, lines, index.frequent(min_docs), name)


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the document `key`, `line_no` and 128-bit `line_hash` of each line of at least `min_chars` characters.

    Lines are trimmed of ASCII whitespace before the length check, and hashing ignores ASCII case.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", posexplode(split_lines("text")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    eligible_lines = lines.filter(length(stripped) >= min_chars)
    return eligible_lines.select(
        "key", "line_no", unhex(md5(ascii_lower(stripped))).alias(HASH_COLUMN)
    )


def drop_frequent_lines(
    docs: DataFrame, lines: DataFrame, frequent: DataFrame, name: str = "lines"
) -> DataFrame:
    """Remove each frequent line from all documents except its `keeper`. `lines` holds the hashed lines of `docs`."""
    duplicates = skew_safe_join(lines, frequent, HASH_COLUMN).filter(
        ~col("key.doc_id").eqNullSafe(col("keeper"))
    )
    annotations = duplicates.groupBy("key").agg(collect_set("line_no").alias("dropped"))

    def rewrite(annotation: Column) -> Column:
        def remove_duplicates(doc_lines: Column) -> Column:
            retained = transform(
                array_except(indices(size(doc_lines)), annotation.dropped),
                lambda i: doc_lines[i],
            )
            return make_struct(
                text=when(annotation.isNull(), col("text")).otherwise(
                    array_join(retained, "\n")
                ),
                n_lines=size(doc_lines).cast("long"),
                n_dropped=coalesce(array_size(annotation.dropped), lit(0)).cast("long"),
            )

        return let(split_lines("text"), remove_duplicates)

    return annotate_documents(docs, document_key(), annotations, name, rewrite)


class LineIndex:
    """Persistent index of line hashes, stored in a directory that later sessions can reopen.

    Supports one writer at a time. A batch is committed only once its manifest is in place, so a
    failed batch can safely be retried. Files not listed in the latest manifest are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark, self._fanout = spark, fanout
        self._files = FileSystem(spark, folder)
        self._folder = self._files.qualified(str(folder))
        self._manifest = {"buckets": get_bucket_count(spark), "levels": [], "logs": []}
        if manifest_names := self._files.names(f"{self._folder}/manifests"):
            self._manifest = json.loads(
                self._files.read_text(f"{self._folder}/manifests/{manifest_names[-1]}")
            )
        self._buckets = self._manifest["buckets"]

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return len(self._manifest["logs"])

    @property
    def runs_per_level(self) -> list[int]:
        """The number of runs at each level, starting at level 0."""
        return [len(runs) for runs in self._manifest["levels"]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of `hash_lines` output. All rows for a `doc_id` must be in the same batch."""
        hash_doc_pairs = lines.select(HASH_COLUMN, "key.doc_id").distinct()
        entries = hash_doc_pairs.groupBy(HASH_COLUMN).agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        new_entries = entries = materialize_and_coalesce(entries)
        for run in self._runs():
            new_entries = new_entries.join(run.hint("merge"), HASH_COLUMN, "left_anti")
        new_run = self._write_run(new_entries.repartition(self._buckets, HASH_COLUMN))
        log = f"logs/{uuid.uuid4().hex}"
        already_indexed = entries.join(
            self._read_run(new_run).hint("merge"), HASH_COLUMN, "left_anti"
        )
        already_indexed.write.parquet(f"{self._folder}/{log}")
        self._commit(
            levels=self._compacted(new_run), logs=[*self._manifest["logs"], log]
        )

    def frequent(self, min_docs: int = 3) -> DataFrame:
        """Return each `line_hash` found in at least `min_docs` documents, with their largest id as `keeper`."""
        log_paths = [f"{self._folder}/{log}" for log in self._manifest["logs"]]
        log_entries = self._spark.read.schema(_ENTRY_SCHEMA).parquet(*log_paths)
        log_totals = log_entries.groupBy(HASH_COLUMN).agg(
            F.sum("n_docs").alias("n_later"), F.max("keeper").alias("later_keeper")
        )
        frequent_per_run = (
            run.join(log_totals.hint("merge"), HASH_COLUMN, "left")
            .filter(col("n_docs") + zeroifnull("n_later") >= min_docs)
            .select(HASH_COLUMN, greatest("keeper", "later_keeper").alias("keeper"))
            for run in self._runs()
        )
        return reduce(
            DataFrame.union,
            frequent_per_run,
            log_entries.select(HASH_COLUMN, "keeper").limit(0),
        )

    def _compacted(self, run: str) -> list[list[str]]:
        """Add `run` to level 0, compact each full level into the next, and return the resulting levels."""
        levels = [list(runs) for runs in self._manifest["levels"]]
        for runs in levels:
            runs.append(run)
            if len(runs) < self._fanout:
                return levels
            run = self._write_run(self._merged(runs))
            runs.clear()
        return [*levels, [run]]

    def _merged(self, runs: list[str]) -> DataFrame:
        """Union the runs into one partition per bucket. Spark would optimise away a plain repartition here."""
        entries = reduce(DataFrame.union, map(self._read_run, runs))
        return entries.repartitionById(
            self._buckets, pmod(F.hash(HASH_COLUMN), lit(self._buckets))
        )

    def _runs(self) -> list[DataFrame]:
        return [
            self._read_run(run) for runs in self._manifest["levels"] for run in runs
        ]

    def _read_run(self, run: str) -> DataFrame:
        return read_bucketed(
            self._spark,
            f"{self._folder}/{run}",
            _ENTRY_SCHEMA,
            HASH_COLUMN,
            self._buckets,
        )

    def _write_run(self, entries: DataFrame) -> str:
        run = f"runs/{uuid.uuid4().hex}"
        write_bucketed(entries, f"{self._folder}/{run}", HASH_COLUMN, self._buckets)
        return run

    def _commit(self, **changes: list) -> None:
        manifest = self._manifest | changes
        temp_path = f"{self._folder}/drafts/{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.rename(
            temp_path, f"{self._folder}/manifests/{self.batches:012}.json"
        )
        self._manifest = manifest
