"""Release years from release-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(release_date: Column | str) -> Column:
    """Integer value of the text before the first ``-``.

    ``'1971'``, ``'1971-05'`` and ``'1971-05-02'`` all give 1971.  Partial dates
    are legal, so no date parsing is involved.  Null when the text is null or
    that part is not an integer.
    """
    d = F.col(release_date) if isinstance(release_date, str) else release_date
    head = F.substring_index(d, "-", 1)
    return F.when(head.rlike(r"^[+-]?[0-9]+\z"), head.try_cast("int"))
