"""Which of many names occur in a text as whole words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.joins import bounded_broadcast
from martloom.operators.keywords import find_keywords
from martloom.session import cut_lineage


def mentions(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """The other columns of ``texts`` beside those of each row of ``names`` whose name the text contains.

    A name counts where no letter or digit stands directly before or after it. Each
    text is read once however many names there are. Both sides are compared as
    they are; fold them first for a loose match.
    """
    named = cut_lineage(names.filter(F.col(name) != ""))
    return find_keywords(texts, text, named, name).join(bounded_broadcast(named), name).drop(name)
