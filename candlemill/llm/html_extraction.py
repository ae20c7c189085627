"""Main text extraction from web pages, using a per-host consensus on the DOM path of the content.

A single page is unreliable: its comments or a sidebar may contain more prose than its article. Pages on the same host
share a few templates, though, so each page votes for the path of its best container. The votes are counted per host,
and a second pass extracts the text at the winning paths. Only votes are shuffled, as long as the winning paths are
small enough to broadcast.

    texts = extract_main_text(pages, select_consensus_paths(pages))
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import text_or_empty
from candlemill.llm.page_layout import PageLayout
from candlemill.llm.tasks import row_udf
from candlemill.operators.keys import skew_aware_join, unique_column_name
from candlemill.workspace import stage_as_parquet


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[A-Za-z]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
        ),
        F.lit(""),
    )


def select_consensus_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that received at least ``min_votes`` and ``min_share`` of its votes.

    Paths are sorted by descending vote count, with ties broken by path. Every row votes, including duplicates, unless
    it has no host or no prose.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            "min_share must be above 0, which bounds the number of winners, and at most 1"
        )
    best_path_udf = row_udf(lambda page: PageLayout(page).best_path(), "string")
    page_paths = pages.select(
        extract_host(url).alias("host"),
        best_path_udf(text_or_empty(html)).alias("path"),
    )
    votes = stage_as_parquet(
        page_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    ).dropna()
    with_totals = skew_aware_join(
        votes, votes.groupBy("host").agg(F.sum("votes").alias("cast")), ["host"]
    )
    winners = with_totals.filter(
        F.col("votes") >= F.greatest(F.col("cast") * min_share, F.lit(min_votes))
    )
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
    return stage_as_parquet(
        winners.groupBy("host").agg(ranked_paths["path"].alias("paths"))
    )


def _extract_page_text(
    html: str, winners: list[str] | None
) -> tuple[str, str | None, bool]:
    layout = PageLayout(html)
    for path in winners or ():
        if (text := layout.text_at(path)) is not None:
            return text, path, True
    path = layout.best_path()
    return layout.text_at(path) if path else "", path, False


def extract_main_text(
    pages: DataFrame, winners: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, its DOM ``path`` and ``by_consensus``, overwriting columns of the same name.

    Text is extracted from the first of the host's winning paths present in the page, falling back to the page's own
    best path. Nested menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined with line
    feeds. Pages are not truncated. Null pages, empty pages and pages without prose produce an empty string. Empty
    input gives empty output.
    """
    host_col = unique_column_name("host", pages)
    paths_col = unique_column_name("paths", pages)
    lookup = winners.select(
        F.col("host").alias(host_col), F.col("paths").alias(paths_col)
    )
    joined = skew_aware_join(
        pages.withColumn(host_col, extract_host(url)), lookup, [host_col], "left"
    )
    extracted = row_udf(
        _extract_page_text, "text string, path string, by_consensus boolean"
    )(text_or_empty(html), paths_col)
    return joined.withColumns(
        {name: extracted[name] for name in ("text", "path", "by_consensus")}
    ).drop(host_col, paths_col)
