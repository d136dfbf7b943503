"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the model
will see.  Here a document is encoded once; each token's place follows from the
byte lengths of the tokens before it, and is joined to the section that it
falls in.  A token across a boundary goes to one section by a stated rule:
``first`` or ``last`` (the section of its first or last byte), or ``most`` (the
section with most of its bytes, the first of equals).  The sections of a
document therefore always sum to its tokens.

Defined cases: a null or empty text has one empty section without tokens;
repeated rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bidscope.llm.corpus import read_documents, slices, text_or_empty, text_buffers

RANKS_FILE = "byte_bpe_50k.tiktoken"
RULES = ("first", "last", "most")
# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sections_of_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, given where tokens and sections end in bytes."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    if rule == "first":
        return first
    last = np.searchsorted(section_ends, token_ends, "left")
    if rule == "last":
        return last
    chosen = first.copy()
    for i in np.flatnonzero(first != last):
        cuts = np.clip(section_ends[first[i] : last[i] + 1], None, token_ends[i])
        chosen[i] += int(np.argmax(np.diff(cuts, prepend=starts[i])))
    return chosen


def _counted(ranks: bytes, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(t) for t in table]
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        for batch in slices(batches, "text", 2 << 20):
            data, ends = text_buffers(batch.column("text"))
            found = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                raw = data[ends[i] : ends[i + 1]]
                cuts = np.append(np.flatnonzero(raw == 10) + 1, len(raw))
                ids = np.array(encode(text), np.int64)
                owner = sections_of_tokens(np.cumsum(sizes[ids]), cuts, rule) if len(ids) else ids
                chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[cuts]
                found.append((chars, np.bincount(np.minimum(owner, len(cuts) - 1), minlength=len(cuts))))
            counts = [len(c) for c, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(np.concatenate([np.arange(n) for n in counts]), pa.int32()),
                    pa.array(np.concatenate([np.append(0, c[:-1]) for c, _ in found]), pa.int64()),
                    pa.array(np.concatenate([c for c, _ in found]), pa.int64()),
                    pa.array(np.concatenate([n for _, n in found]), pa.int64()),
                ],
                names=["doc_id", "section", "start_char", "end_char", "n_tokens"],
            )

    return run


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """``(doc_id, section, start_char, end_char, n_tokens)`` for every line of every text.

    A section is a line with its line break; ``end_char`` is exclusive.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, section int, start_char long, end_char long, n_tokens long"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(_counted(ranks, rule), schema)


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document; boundary tokens go where most of their bytes lie."""
    return count_section_tokens(read_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
