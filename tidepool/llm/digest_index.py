"""Drop exact copies of texts with an index of digests that outlives the job.

The index is a table of one row for every different text, dealt to buckets by digest and sorted by it.
New texts are compared with it by a merge join that leaves out what is known, in which the index stays
where it is, and what is left is appended. So a load costs what it brings, however large the index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.scratch import scratch_folder, stored
from tidepool.session import unique_name
from tidepool.sources.tables import read_input

# A text is frequent if more than one in so many rows has it; there are fewer such texts than this number.
FREQUENT = 1000


def digest_of(text: Column) -> Column:
    """Digest of a text without its white space; NULL counts as empty."""
    dense = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", "")
    return F.unhex(F.sha2(dense.cast("binary"), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``digest`` of each text, and its length in ``chars``, white space included."""
    chars = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest_of(F.col("text")).alias("digest"), chars.alias("chars"))


@dataclass(frozen=True)
class DigestIndex:
    """A stored index, read as the catalog table ``table``: ``digest``, and ``keep_id``, the document that
    brought it."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, root: str, buckets: int | None = None) -> DigestIndex:
        """Open the index in the folder ``root``, and make it if there is none.

        Its number of buckets stays as it was made, by default as many as the session's shuffles have.
        """
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        found = [name for name in found if name.startswith("buckets-")]
        buckets = int(found[0].split("-")[1]) if found else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = unique_name("digests")
        location = f"{root.rstrip('/')}/buckets-{buckets}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
        return cls(spark, table, buckets)

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append the texts among ``rows`` (doc_id, digest, chars) that the index lacks.

        Of equal texts the longest enters, white space included, and of those the smallest doc_id, or
        NULL if none has one. What an earlier load brought stays. Adding rows again changes nothing, so
        a load that was stopped can be repeated.
        """
        order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id")
        texts = rows.groupBy("digest").agg(F.min(order).alias("first")).select("digest", F.col("first.doc_id").alias("keep_id"))
        new = texts.join(self.entries().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)


def find_copies(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``doc_id`` and ``digest`` of ``rows`` with the ``keep_id`` that the index has for the text, the
    ``group_size``, rows with this text, and whether the row is ``kept``.

    Rows that repeat a doc_id share its lot. Rows of frequent texts are not moved: these texts are few, and
    sent to all tasks.
    """
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    texts = stored(sizes.join(index.entries().hint("merge"), "digest"), "texts")
    frequent = F.broadcast(texts.where(F.col("group_size") * FREQUENT > rows.count()))
    rest = rows.join(frequent.select("digest"), "digest", "left_anti").join(texts.hint("merge"), "digest")
    return rows.join(frequent, "digest").unionByName(rest).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) whose text neither the index nor another
    document has; their texts enter the index."""
    index.add(text_digests(docs))
    entries = index.entries()
    same = (digest_of(docs["text"]) == entries["digest"]) & docs["doc_id"].cast("long").eqNullSafe(entries["keep_id"])
    return docs.join(entries.hint("merge"), same, "left_semi")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of every document, through a new index.

    Equal texts differ in length by white space. Longer texts than the mean are loaded first, the others
    after them, so that the longest original of each text is the one that stays.
    """
    rows = stored(text_digests(read_input(spark, folder, "documents")), "digests")
    index = DigestIndex.open(spark, scratch_folder(spark, "digest_index"))
    mean = rows.agg(F.coalesce(F.avg("chars"), F.lit(0.0))).first()[0]
    index.add(rows.where(F.col("chars") > mean))
    index.add(rows.where(F.col("chars") <= mean))
    return find_copies(rows, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
