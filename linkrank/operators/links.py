"""Basic transformations of a graph's links.

Throughout the operators, *links* are rows of ``src`` and ``dst``, and *lines* are rows of ``src`` and the
array ``dsts``. Ids are 64-bit integers and never null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
)

LINK_COLUMNS = ["src", "dst"]


def explode_links(lines: DataFrame) -> DataFrame:
    """Explode each line into one link per destination."""
    return lines.select("src", explode("dsts").alias("dst"))


def drop_self_links(links: DataFrame) -> DataFrame:
    """Drop links from a page to itself."""
    return links.filter(col("src") != col("dst"))


def simple_links(links: DataFrame) -> DataFrame:
    """Return the distinct ``src`` and ``dst`` pairs, excluding self-links."""
    return drop_self_links(links).select("src", "dst").distinct()


def count_link_copies(links: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct link as ``copies``."""
    return links.groupBy("src", "dst").agg(count("*").alias("copies"))


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, keeping all other columns."""
    other_columns = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(
        col("dst").alias("src"), col("src").alias("dst"), *other_columns
    )


def to_bidirectional(links: DataFrame) -> DataFrame:
    """Return each link in both directions, excluding self-links; ``forward`` flags the original direction."""
    directions = stack(lit(2), "src", "dst", lit(True), "dst", "src", lit(False))
    return drop_self_links(links).select(directions.alias("src", "dst", "forward"))


def to_undirected(links: DataFrame) -> DataFrame:
    """Return each link in both directions, excluding self-links."""
    return to_bidirectional(links).drop("forward")


def get_neighbor_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct pairs of different pages linked in either direction, with the lower id as ``src``."""
    ordered = links.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return simple_links(ordered)


def get_link_endpoints(links: DataFrame) -> DataFrame:
    """Return one ``page_id`` row per link endpoint, dropping unresolved (null) destinations."""
    return links.select(explode(array("src", "dst")).alias("page_id")).dropna()
