"""Encyclopedia biographies that probably describe someone else than the author they are stored for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import folded_text
from shelfwise.operators.normalize import author_pages


def review_wiki_bios(latest: DataFrame) -> DataFrame:
    """(aid, name, page_title, reason) per author and reason to doubt the page found for the name.

    ``disambiguation``: the page only lists others. ``other_name``: its title is not the author's name,
    with or without a closing part in brackets. ``shared_page``: another author got the same page.
    """
    title, name = folded_text(F.col("page_title")), folded_text(F.col("name"))
    first_line = folded_text(F.substring_index("wiki_bio", "\n", 1))
    plain_title = F.btrim(F.regexp_replace(title, r"\([^(]*\)\z", ""))
    # The texts are judged where they are joined, so that none travels on.
    found = author_pages(latest).where("wiki_bio is not null").select(
        "aid", "name", "page_title",
        (title.endswith("(disambiguation)") | first_line.endswith("may refer to:")).alias("disambiguation"),
        ((name != title) & (name != plain_title)).alias("other_name"),
    )
    shared = found.groupBy("page_title").agg((F.min("aid") != F.max("aid")).alias("shared_page")).where("shared_page")
    flagged = found.join(shared, "page_title", "left")
    reasons = F.array_compact(F.array(*[F.when(F.col(r), r) for r in ("disambiguation", "other_name", "shared_page")]))
    return flagged.select("aid", "name", "page_title", F.explode(reasons).alias("reason"))
