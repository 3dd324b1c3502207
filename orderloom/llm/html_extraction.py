"""Main text extraction from web pages using per-host consensus.

Scoring a page in isolation picks the wrong container when a short article sits next to long boilerplate.
However, a site's pages share a few templates. Each page therefore votes for the path of its highest-scoring
container, and a second pass extracts the text using the host's consensus paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from orderloom.llm.html_page import Page
from orderloom.llm.tasks import map_chunks, sanitize_text
from orderloom.llm.urls import extract_host
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize


def select_consensus_paths(
    pages: DataFrame, min_votes: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that received at least ``min_votes`` and ``min_share`` of its votes.

    ``min_share`` bounds the number of paths per host. Pages with no host or no text don't vote.
    """

    def compute_votes(batch: pa.RecordBatch) -> dict:
        containers = (Page.parse(html).best() for html in batch["html"].to_pylist())
        return {
            "host": batch["host"],
            "path": [
                container.path if container.score else None for container in containers
            ],
        }

    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), sanitize_text("html")
    ).where("host != ''")
    votes = materialize(
        map_chunks(pages_with_host, compute_votes, "host string, path string")
        .dropna()
        .groupBy("host", "path")
        .count()
    )
    host_totals = votes.groupBy("host").agg(F.sum("count").alias("turnout"))
    candidate_paths = join_lookup(
        votes.where(col("count") >= min_votes), host_totals, ["host"]
    )
    consensus_paths = candidate_paths.where(col("count") >= min_share * col("turnout"))
    return consensus_paths.groupBy("host").agg(
        sort_array(collect_list("path")).alias("paths")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``container`` path and a ``by_consensus`` flag.

    ``paths`` is the output of `select_consensus_paths`, computed from ``pages`` by default. A page that matches
    several paths uses the highest-scoring one, or the first in a tie; a page that matches none falls back to its
    own best container. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    excluded. Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are separated by a blank line.

    Null or empty HTML produces empty text, and a page with no host uses its own best container. Rows with a null
    or duplicate ID each vote and are each returned. Empty input produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        extracted = {"text": [], "container": [], "by_consensus": []}
        for html, host_paths in zip(
            batch["html"].to_pylist(),
            batch["paths"].fill_null([]).to_pylist(),
            strict=True,
        ):
            page = Page.parse(html)
            container = page.best(host_paths)
            extracted["text"].append(page.text_of(container))
            extracted["container"].append(container.path)
            extracted["by_consensus"].append(container.path in host_paths)
        return {"page_id": batch["page_id"], "url": batch["url"], **extracted}

    url = col("url").cast("string")
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        url,
        extract_host(url).alias("host"),
        sanitize_text("html"),
    )
    pages_with_paths = join_lookup(
        pages_with_host,
        select_consensus_paths(pages) if paths is None else paths,
        ["host"],
        "left",
    )
    schema = "page_id bigint, url string, text string, container string, by_consensus boolean"
    return map_chunks(pages_with_paths, extract_batch, schema)
