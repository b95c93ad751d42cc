"""Named queries over a folder containing ``documents``, ``labels``, ``benchmark`` and ``pages``.

Tokenizer files are loaded from the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.functions import literals
from kerbscope.llm.backoff import score_documents
from kerbscope.llm.corpus import Corpus, load_byte_vocabulary, load_word_vocabulary
from kerbscope.llm.decontamination import flag_contaminated
from kerbscope.llm.fill_in_middle import apply_fill_in_middle, restore_text
from kerbscope.llm.main_text import extract_main_text
from kerbscope.llm.packing import cut_into_pieces, pack_pieces
from kerbscope.llm.quality import fit_quality_model_from_labels, judge_quality
from kerbscope.llm.simhash import near_duplicate_groups
from kerbscope.llm.token_store import read_token_files, write_token_files
from kerbscope.operators.frames import assign, row_count
from kerbscope.session import new_work_folder


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible."""
    docs = Corpus(spark, folder).documents
    return pack_pieces(
        _with_checksum(cut_into_pieces(docs, load_byte_vocabulary())), row_count(docs)
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_documents(Corpus(spark, folder).documents)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(Corpus(spark, folder).documents)


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token files, then read them back with checksums."""
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        Corpus(spark, folder).documents, output_dir, load_word_vocabulary()
    )
    return _with_checksum(read_token_files(spark, output_dir))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains an exact or near match of a benchmark passage."""
    corpus = Corpus(spark, folder)
    return flag_contaminated(corpus.documents, corpus.benchmark)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(Corpus(spark, folder).pages)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document by its text statistics and similarity to those labelled as good."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents
    return judge_quality(docs, fit_quality_model_from_labels(docs, corpus.labels))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle to each document, with digests of the output and restored text."""
    return apply_fill_in_middle(Corpus(spark, folder).documents).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(text, 256) AS output_sha256",
        f"sha2({restore_text('text', 'form')}, 256) AS restored_sha256",
    )


def _with_checksum(tokens_df: DataFrame) -> DataFrame:
    return assign(tokens_df, ids_crc32="crc32(token_ids)").drop("token_ids")
