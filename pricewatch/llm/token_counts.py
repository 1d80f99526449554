"""Count tokens as a tokenizer gives them for whole texts, however long.

A byte-level tokenizer first splits a text into parts (words, numbers, signs, blanks) and
then encodes each part on its own. Where a part starts, what came before no longer matters.
Two consequences keep the counts exact without encoding every text whole:

* Blanks after other characters always start a part, so the counts of the words between
  such places add up, and a task remembers them.
* Huge texts are encoded in overlapping chunks. Where two chunks both start a part inside
  their overlap, the earlier one is right up to there and the later one from there on: they
  are spliced. Where they never agree, the overlap is widened.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewatch.session import read_table

#: Texts of more characters are encoded in chunks of this length.
CHUNK, OVERLAP = 1 << 15, 256
#: Distinct words that a task remembers at most, and their longest.
REMEMBERED, LONGEST = 1_000_000, 64

_WORD = re.compile(r"\s*\S+|\s+")
#: Python counts these as blanks, tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter(dict):
    """Token counts of texts; as a dictionary, the remembered counts of words."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_file(path), chunk, overlap
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        split, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        #: The longest added token: so far from its end a chunk may misread the text.
        self.margin = max([3, *(len(token["content"]) for token in added)])
        #: Whether parts depend on nothing before them.
        self.by_part = (
            parts["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"]
            and not any(token["lstrip"] or token["rstrip"] or token["single_word"] or re.search(r"\s", token["content"])
                        for token in added))

    def _whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, word: str) -> int:
        n = self._whole(word)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not self.by_part:
            return self._whole(text)
        if len(text) > self.chunk:
            return self._spliced(text)
        if _SEPARATORS.search(text):
            return self._whole(text)
        return sum(map(self.__getitem__, _WORD.findall(text)))

    def _parts(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Where the parts of a chunk start, with the tokens before each, and its number of tokens."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        starts, last = {}, None
        for i, (word, (at, _)) in enumerate(zip(found.word_ids, found.offsets)):
            if word != last:
                starts[start + at], last = i, word
        return starts, len(found)

    def _spliced(self, text: str) -> int:
        total, start, end, size = 0, 0, self.chunk, len(text)
        known, tokens = self._parts(text, start, end)
        while end < size:
            overlap, common = self.overlap, None
            while common is None and end - overlap > start:
                after = end - overlap
                following, count = self._parts(text, after, min(after + overlap + self.chunk, size))
                common = max((at for at in following if start < at <= end - self.margin and at in known), default=None)
                overlap *= 2
            if common is None:  # no part ends in the whole chunk: read on from its proven start
                end = min(start + 2 * (end - start), size)
                known, tokens = self._parts(text, start, end)
                continue
            total += known[common] - known[start]
            start, end = common, min(after + overlap // 2 + self.chunk, size)
            known, tokens = following, count
        return total + tokens - known[start]


@cache
def shared_counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that words are remembered between them."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count bytes and tokens of every text, without begin or end tokens.

    ``tokenizer`` is the path of a tokenizers file that every executor can read. Strings of
    special tokens inside a text count as that token. Returns one row per input row: the id,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Other input
    columns are not returned, so none can clash. A null or empty text has no tokens; null and
    repeated ids stay as they are; a text of any length is encoded in bounded chunks, unless a
    single word is longer; an empty table gives an empty one.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(shared_counter(tokenizer).count).astype("int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                        tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark, folder: str) -> DataFrame:
    """Per document: bytes, byte-level tokens, and whether they exceed 1,024."""
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
