"""Main text extraction from web pages using per-host consensus on container paths.

Pages on a host share a few templates. Each page scores its containers and votes for the top-scoring path. A path is
accepted if most pages that list it as a candidate also vote for it, and all pages are then re-extracted using these
consensus paths. This avoids losing a short article to a long sidebar that outscores it on an individual page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)

from tillstream.llm.batches import row_wise_udf
from tillstream.llm.html_blocks import Page
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize

_MAX_CANDIDATE_PATHS = 8
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.05
) -> DataFrame:
    """Return the consensus `paths` for each `host` that has any, in descending order of votes.

    A path needs at least `min_votes` and `min_share` of its host's votes, so a host has at most 1 / `min_share` paths.
    """
    candidate_paths = row_wise_udf(_candidate_paths, "array<array<string>>")(_html())
    candidates = pages.where(_host() != "").select(
        _host().alias("host"), posexplode(candidate_paths).alias("rank", "path")
    )
    votes = col("votes")
    path_votes = candidates.groupBy("host", "path").agg(
        count_if(col("rank") == 0).alias("votes"), count("*").alias("of")
    )
    path_votes = materialize(path_votes.where(votes > 0))
    host_votes = materialize(
        path_votes.groupBy("host").agg(F.sum(votes).alias("turnout"))
    )
    majority_paths = lookup_join(
        path_votes.where((2 * votes > col("of")) & (votes >= min_votes)),
        host_votes,
        ["host"],
    )
    sorted_paths = sort_array(collect_list(struct(-votes, "path")))["path"].alias(
        "paths"
    )
    return materialize(
        majority_paths.where(votes >= min_share * col("turnout"))
        .groupBy("host")
        .agg(sorted_paths)
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each row of `pages`, which must have `page_id`, `url` and `html` columns.

    Returns `page_id`, `url`, `text`, `n_chars` and `by_consensus`. The text excludes menus, notices, ads, forms,
    comments and markup. It has one block per line, with character references decoded and whitespace collapsed.
    `paths` defaults to `find_consensus_paths(pages)`. A page with no url, or with none of its host's paths, falls
    back to its own top-scoring container.

    Null, empty or boilerplate-only HTML produces empty text. Pages are parsed in full regardless of length or depth.
    Duplicate rows each vote and are each returned. Other columns are ignored, and empty input gives empty output.
    """
    paths = find_consensus_paths(pages) if paths is None else paths
    pages_with_host = pages.select(
        "page_id", "url", _host().alias("host"), _html().alias("html")
    )
    main_content = row_wise_udf(_extract, "text string, by_consensus boolean")(
        "html", "paths"
    ).alias("main")
    extracted = lookup_join(pages_with_host, paths, ["host"], "left").select(
        "page_id", "url", main_content
    )
    n_chars = length("main.text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "main.text", n_chars, "main.by_consensus")


def _host() -> Column:
    return lower(regexp_extract("url", _HOST_PATTERN, 1))


def _html() -> Column:
    return coalesce("html", lit("")).cast("binary")


def _read(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", "replace"))


def _candidate_paths(html: bytes) -> list[list[str]]:
    return [
        container.path for container in _read(html).ranking()[:_MAX_CANDIDATE_PATHS]
    ]


def _extract(html: bytes, paths: list[list[str]] | None) -> tuple[str, bool]:
    page = _read(html)
    consensus_matches = [
        container for path in paths or () if (container := page.find(path))
    ]
    candidates = consensus_matches or page.ranking()
    best = max(candidates, key=lambda container: container.score, default=None)
    return page.text_of(best) if best else "", bool(consensus_matches)
