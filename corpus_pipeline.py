"""From raw documents to packed training text: filter, deduplicate, mix and pack."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.mixing import mix_documents
from tickwise.llm.packing import pack_mixed
from tickwise.llm.repeated_text import drop_repeated_passages
from tickwise.llm.simhash import drop_near_duplicates
from tickwise.llm.toxicity import drop_toxic
from tickwise.session import work_folder
from tickwise.sources.tables import read_table

#: Each stage takes (spark, docs, tables_dir). Its result is written and read again as the next one's docs.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_documents),
    ("packing", pack_mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, keeping each result in the shared checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), f"{work_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
