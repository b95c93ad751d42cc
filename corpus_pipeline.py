"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. Null text is treated as empty, text is never truncated, each row is evaluated on its
own text even if its id is null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbscope.llm.corpus import Corpus, load_byte_vocabulary
from kerbscope.llm.decontamination import drop_contaminated
from kerbscope.llm.packing import pack_documents
from kerbscope.llm.quality import drop_low_quality, fit_quality_model_from_labels
from kerbscope.llm.secret_scan import redact_secrets
from kerbscope.llm.simhash import drop_near_duplicates
from kerbscope.operators.frames import assign
from kerbscope.session import build_session, new_work_folder
from kerbscope.sources import formats
from kerbscope.sources.versions import VersionStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive, or rejected by the quality model."""
    return drop_low_quality(
        docs, fit_quality_model_from_labels(docs, Corpus(spark, sf_dir).labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, their checksum and the sequence position for each document chunk."""
    return assign(
        pack_documents(docs, load_byte_vocabulary()), ids_crc32="crc32(token_ids)"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    Each stage attempt writes a new version in ``out_dir`` and records its lineage, so a failed run
    can be retried: a stage is skipped if it already completed on the same input, and recomputed
    otherwise. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    corpus = Corpus(spark, sf_dir)
    base_dir = out_dir or new_work_folder(spark, "corpus")
    docs = corpus.documents
    lineage = corpus.stamp("documents", "labels", "benchmark")
    for name, stage in STAGES:
        store = VersionStore(spark, f"{base_dir}/{name}")
        version = store.current()
        if version is None or version.note["source"] != lineage:
            version = store.draft()
            formats.save(stage(spark, docs, sf_dir), version.folder, replace=False)
            store.publish(version, source=lineage)
        docs = formats.load(spark, version.folder)
        lineage = f"{lineage} {name} {version.number}"
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="where each stage saves its result")
    options = parser.parse_args()
    run(build_session(), options.data, options.out)


if __name__ == "__main__":
    main()
