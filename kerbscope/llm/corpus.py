"""Load a corpus's input tables, stored as ``<name>.parquet`` in one folder, and its tokenizers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbscope.llm.tokenizing import Vocabulary, tokenizer_path


@dataclass(frozen=True)
class Corpus:
    """Readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text`` and any metadata columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary ``quality`` labels (0 or 1) for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items for model evaluation: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Web pages: ``page_id``, ``url`` and raw ``html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """One row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def stamp(self, *tables: str) -> str:
        """Return a fingerprint that changes when a file in ``tables`` is added, removed or modified."""
        paths = [f"{self.folder}/{table}.parquet" for table in tables]
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def load_byte_vocabulary(
    folder: str | None = None, specials_as_text: bool = False
) -> Vocabulary:
    """Load the byte-level BPE vocabulary (50,257 ids) from ``folder``, defaulting to TOKENIZER_DIR."""
    return Vocabulary(tokenizer_path("byte_bpe_50k.json", folder), specials_as_text)


def load_word_vocabulary(
    folder: str | None = None, specials_as_text: bool = False
) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers (49,408 ids).

    Reads from ``folder``, defaulting to TOKENIZER_DIR.
    """
    return Vocabulary(tokenizer_path("word_bpe_49k.json", folder), specials_as_text)
