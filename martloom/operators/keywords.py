"""Thousands of keywords found in one pass over each text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.session import cut_lineage

BLOCK_CHARS = 4_000_000  # of keywords in one automaton, which takes about 100 bytes for each


def _in_word(char: str) -> bool:
    return char.isalpha() or char.isdecimal()


def _stands_alone(text: str, start: int, end: int) -> bool:
    return not (start and _in_word(text[start - 1])) and not _in_word(text[end : end + 1])


def find_keywords(texts: DataFrame, text: str, keywords: DataFrame, keyword: str, whole_words: bool = True) -> DataFrame:
    """The other columns of ``texts`` beside each different ``keyword`` that their text contains, once each.

    All keywords go through one Aho-Corasick automaton, so a text is read once however
    many there are; more than fit into a block are searched in blocks. Keywords that
    overlap or lie within others are all found. With ``whole_words`` no letter or
    digit of any script may stand directly before or after. Empty keywords and NULLs
    are never found.
    """
    words = cut_lineage(keywords.select(keyword).filter(F.length(keyword) > 0).distinct())
    blocks = (words.agg(F.sum(F.length(keyword))).first()[0] or 0) // BLOCK_CHARS + 1
    keep = [c for c in texts.columns if c != text]
    rows = texts.filter(F.col(text).isNotNull()).select(text, F.struct(*keep).alias("row"))
    schema = texts.select(*keep).schema.add(keyword, "string")

    def finder(words: list[str]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for word in words:
                automaton.add_word(word, word)
            automaton.make_automaton()
            for batch in batches:
                at, found = [], []
                for i, body in enumerate(batch.column(0).to_pylist()):
                    hits = {
                        word for end, word in automaton.iter(body)
                        if not whole_words or _stands_alone(body, end + 1 - len(word), end + 1)
                    }
                    at += [i] * len(hits)
                    found += sorted(hits)
                kept = batch.column(1).take(pa.array(at, pa.int64())).flatten()
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string())], names=schema.names)

        return find

    result = None
    for block in range(blocks):
        some = [r[0] for r in words.filter(F.pmod(F.xxhash64(keyword), F.lit(blocks)) == block).collect()]
        if some:
            part = rows.mapInArrow(finder(some), schema)
            result = part if result is None else result.unionByName(part)
    return texts.sparkSession.createDataFrame([], schema) if result is None else result
