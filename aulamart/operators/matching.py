"""Match texts with typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(texts: Column) -> Column:
    """All texts that one of ``texts`` leaves when it loses a character."""
    def shorter(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                           lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def shortened(text: Column, most: int) -> Column:
    """Hashes of the text and of all that it becomes by losing up to ``most`` characters."""
    forms = [F.array(text)]
    for _ in range(most):
        forms.append(_without_one(forms[-1]))
    return F.array_distinct(F.transform(F.concat(*forms), lambda form: F.xxhash64(form)))


def similar_texts(left: DataFrame, right: DataFrame, left_text: str, right_text: str, most: int = 2) -> DataFrame:
    """Pairs of texts with an edit distance of at most ``most``, as ``left_text``, ``right_text`` and ``distance``.

    Texts that are this close become equal when each loses up to ``most`` characters. So only
    texts with a shortened form in common are compared, and none is missed. Each side's texts
    have to be distinct; NULL is close to nothing. The distance counts characters inserted,
    deleted or replaced.

    A text has about a hundred forms, which the size of its table doesn't show. So the texts are dealt
    over all tasks before they are shortened, and neither side's forms are ever broadcast.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [df.select(name).filter(F.col(name).isNotNull()).repartition(tasks).select(name, F.explode(shortened(F.col(name), most)).alias("_form"))
             for df, name in ((left, left_text), (right, right_text))]
    candidates = sides[0].join(sides[1].hint("merge"), "_form").select(left_text, right_text).distinct()
    return candidates.withColumn("distance", F.levenshtein(left_text, right_text, most)).filter(F.col("distance") >= 0)
