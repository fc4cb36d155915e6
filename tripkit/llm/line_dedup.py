"""Site-relative line dedup: drop the lines that too many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.columns import broadcast_if_small, lines, total

# A template prints its lines on every page of a section, and a section can be a few
# hundredths of a site; lines that people write hardly come back on one page in a hundred.
MAX_RATIO = 0.03
# Two pages with common lines may be one page stored twice, which would lose its whole text.
MIN_PAGES = 3


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(
    df: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``(host, lines, pages)``: per host the hashes of its boilerplate lines.

    A line is boilerplate when more than ``max_ratio`` of the host's pages, and at least
    ``min_pages`` of them, hold it. Each page counts a line once, and Spark adds up the
    counts before the shuffle, so neither a hot host nor a line on every page gathers
    rows in one task. A host keeps at most (lines per page / ``max_ratio``) hashes.
    """
    pages = df.select(F.col(host).alias("host"), lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    spread = (
        pages.select("host", F.explode(F.array_distinct(F.transform("lines", _key))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
    )
    named = sizes.select(F.col("host").alias("site"), "pages")
    return (
        spread.join(named, F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("with_line") > max_ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"), F.first("pages").alias("pages"))
    )


def drop_site_boilerplate(
    df: DataFrame,
    host: str = "source",
    text: str = "text",
    into: str = "line_dedup",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Add ``into``, a struct of each page's text without its site's boilerplate lines.

    Fields: ``clean_text``, ``n_lines`` (non-blank lines), ``n_dropped``. Rows with a
    NULL host form one site; a NULL text becomes an empty ``clean_text``; repeated rows
    each count as a page. Lines are compared without surrounding blanks. A text that
    loses nothing comes back unchanged, blank lines included. An existing column named
    ``into`` is replaced.
    """
    found = site_boilerplate(df, host, text, max_ratio, min_pages).checkpoint()
    n_hashes = found.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    site, common = "__site", "__common"
    side = broadcast_if_small(found.select(F.col("host").alias(site), F.col("lines").alias(common)), n_hashes)
    whole = F.coalesce(F.col(text), F.lit(""))
    is_common = lambda line: F.coalesce(F.array_contains(F.col(common), _key(line)), F.lit(False))
    kept = F.filter(F.split(whole, "\n"), lambda line: ~is_common(line))
    return (
        df.drop(into)
        .join(side, F.col(host).eqNullSafe(F.col(site)), "left")
        .withColumn(
            into,
            F.struct(
                F.array_join(kept, "\n").alias("clean_text"),
                F.size(lines(whole)).alias("n_lines"),
                total(F.transform(lines(whole), lambda x: is_common(x).cast("int"))).cast("int").alias("n_dropped"),
            ),
        )
        .drop(site, common)
    )
