"""From raw documents to packed training sequences.

Documents pass quality rules, lose lines that many of them share, lose near
copies, are mixed by source and are packed. Each stage takes the session,
the documents left by the stage before and the folder with the other tables.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.common import read, stored
from agrolens.llm.linededup import drop_common_lines
from agrolens.llm.mixing import mix_sources, take_copies
from agrolens.llm.neardup import keep_one_of_each
from agrolens.llm.packing import pack
from agrolens.llm.quality import apply_rules, fit_rules
from agrolens.llm.queries import ranks_file


def pass_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    rules = fit_rules(docs, read(spark, root, "labels"))
    return apply_rules(docs, rules).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that three or more of them hold, but for one copy of each line."""
    return with_length(drop_common_lines(docs).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without near copies: one of each group stays."""
    return keep_one_of_each(docs).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return take_copies(mix_sources(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2,048 tokens, as the pieces of documents they consist of."""
    return pack(docs, ranks_file())


def with_length(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars` brought up to date with the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in `root`, each written before the next reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
