"""Flat token files as used by many trainers: 16-bit ids, an EOS id after each text, no index."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.llm.batches import Batches, map_texts
from kerbscope.llm.inputs import select_document_texts
from kerbscope.llm.separator_scan import count_document_tokens, list_token_files
from kerbscope.llm.tokenizing import Vocabulary
from kerbscope.operators.frames import assign, materialise
from kerbscope.sources import storage
from kerbscope.sources.files import create_file

_FILE_NAME = "substring_index(path, '/', -1)"


def write_flat_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, eos_id: int
) -> DataFrame:
    """Write one file per task and return a manifest of each row's ``file`` and ``document`` index.

    ``eos_id`` must not occur in any tokenized text. Null texts are written as empty documents,
    duplicate rows are all written, and other columns are ignored.
    """
    root = storage.qualify_path(docs.sparkSession, folder)
    storage.make_folder(docs.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        file_name = f"{uuid.uuid4().hex}.bin"
        encoder = vocabulary.encoder()
        n_written = 0
        with create_file(f"{root}/{file_name}") as stream:
            for batch in batches:
                ids, _ = encoder.encode(batch["text"], eos_id)
                if ids.max() >= 2**16:
                    raise ValueError("The ids of this vocabulary do not fit 16 bits.")
                stream.write(ids.astype("<u2"))
                indices = n_written + np.arange(len(batch))
                n_written += len(batch)
                yield pa.record_batch(
                    {
                        "file": [file_name] * len(batch),
                        "document": indices,
                        "doc_id": batch["doc_id"],
                    }
                )

    schema = "file string, document bigint, doc_id bigint"
    return materialise(map_texts(select_document_texts(docs), write_partition, schema))


def count_written_tokens(manifest: DataFrame, folder: str, eos_id: int) -> DataFrame:
    """Scan ``write_flat_files`` output and return ``doc_id``, ``n_tokens`` and ``is_closed``."""
    files = assign(list_token_files(manifest.sparkSession, folder), file=_FILE_NAME)
    # Exclude orphaned files left in the folder by failed task attempts.
    files = files.join(manifest.select("file").distinct(), "file", "semi")
    counts = assign(count_document_tokens(files, eos_id), file=_FILE_NAME)
    return counts.join(manifest, ["file", "document"]).select(
        "doc_id", "n_tokens", "is_closed"
    )
