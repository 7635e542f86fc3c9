"""PageRank and link analysis for large graphs on Spark DataFrames.

The top-level API covers reading a text dump, ranking it and writing reports. See the subpackages for the rest.
"""

from linkrank.jobs.files import write_reports
from linkrank.operators.pagerank import ideal_pagerank, link_pagerank, taxation_pagerank
from linkrank.operators.report import top_titled
from linkrank.session import build_session
from linkrank.sources.dump import read_links, read_titles
from linkrank.sources.sinks import write_ranking

__all__ = [
    "build_session",
    "ideal_pagerank",
    "link_pagerank",
    "read_links",
    "read_titles",
    "taxation_pagerank",
    "top_titled",
    "write_ranking",
    "write_reports",
]
