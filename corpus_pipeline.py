"""Prepare a corpus for training: filter, deduplicate, mix and pack it.

Each stage takes (spark, documents, folder of tables) and returns documents
with the same columns, but for the last, which returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.minhash import near_duplicates
from pricelake.llm.mixing import WORDS, mix_sources
from pricelake.llm.packing import pack_documents
from pricelake.llm.repeats import remove_repeats
from pricelake.sources.staging import staged
from pricelake.llm.toxicity import held_out, score, train

#: Documents scored at least so high are left out.
TOXIC = 0.3
#: Words of the shortest passage that is cut where it repeats.
PASSAGE = 51


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works with; all others ride along in one
    struct, so that their names never clash with the stage's own."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_packed`` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c if c in rows.columns[: rows.columns.index("others")] else f"others.c{i}").alias(c)
                         for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, as learned from the labels beside them.

    Null and empty texts stay unless labels say that most such texts are toxic.
    Repeated rows are judged alike. No documents, or none labelled, leave all.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return _unpacked(score(_packed(docs, "doc_id", "text"), model, keep=True).where(F.col("score") < TOXIC), docs)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Packed documents with a key of their own, and one of each set of rows
    that share id and text.

    The key is the id. Ids that stand for several texts, and null, are replaced
    by a negative hash of id and text.
    """
    rows = _packed(docs, "doc_id", "text")
    unclear = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1 or id is null").select("id")
    unclear = staged(unclear, "repeated-ids")
    if unclear.isEmpty():
        return rows.withColumn("key", F.col("doc_id").cast("long"))
    same = rows["doc_id"].eqNullSafe(unclear["id"])
    digest = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    return rows.join(unclear, same, "left_anti").withColumn("key", F.col("doc_id").cast("long")).unionByName(
        rows.join(unclear, same, "left_semi").withColumn("key", digest).dropDuplicates(["key"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are 80 % alike.

    Of a repeated row one copy stays. Different texts under one id are compared
    like any others. Null texts and those without words are alike to none.
    """
    rows = _with_keys(docs)
    dropped = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("key"))
    return _unpacked(rows.join(dropped, "key", "left_anti").select("doc_id", "text", "others"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that stand elsewhere too.

    Documents of which no word is left go; those that had none before stay.
    A column n_chars is counted anew. A null text becomes an empty one.
    """
    cut = remove_repeats(_packed(docs, "doc_id", "text"), PASSAGE, keep=True, words=True)
    cut = cut.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(WORDS))
    rows = _unpacked(cut.select("doc_id", F.col("kept_text").alias("text"), "others"), docs)
    if "n_chars" not in docs.columns:
        return rows
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source gets its target of words.

    A document taken more than once becomes as many rows. Texts without words
    cost nothing and are taken as often as their source's documents are at
    least. A null source is a source of its own.
    """
    taken = mix_sources(_packed(docs, "doc_id", "text", "source")).where("repeats > 0")
    copies = taken.select("doc_id", "text", "source", "others", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    return _unpacked(copies, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens.

    Null and empty texts are a single end token. Repeated rows are packed each.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
