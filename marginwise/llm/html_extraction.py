"""Extract a page's main text by removing lines it shares with the page with the closest URL.

Pages with similar paths on the same site share a template, so pages are sorted by host and path
and compared with the previous and next page. Balanced range partitioning spreads a large host over
many tasks. Each partition also receives the boundary pages of its two adjacent partitions, so the
split points do not affect the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    get,
    inline_outer,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from marginwise.functions.arithmetic import constant_array
from marginwise.llm.alignment import find_shared_line_indices
from marginwise.llm.batches import map_texts
from marginwise.llm.html_lines import Line, parse_page
from marginwise.llm.key_ranges import KeyRange, split_into_ranges, range_index
from marginwise.llm.text import to_valid_utf8
from marginwise.llm.urls import extract_host, extract_path
from marginwise.session import get_shuffle_partitions
from marginwise.workers import Batches, map_batches

_DUPLICATE_OVERLAP_THRESHOLD = 0.7
# A comment section can be longer than the preceding article, but rarely by more than this factor.
_MAX_COMMENTS = 4
_PAGES_PER_BATCH = 256
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_url": pa.string(),
        "n_shared_lines": pa.int64(),
        "n_deleted_lines": pa.int64(),
    }
)


class _PageRecord(NamedTuple):
    """A page in sort order. ``own`` is false if it was replicated from an adjacent partition."""

    page_id: int | None
    url: str | None
    key: str
    own: bool
    lines: list[Line]

    @property
    def host(self) -> str:
        return self.key.partition("/")[0]


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted ``text`` and comparison details per page.

    A page's partner is the neighbour on the same host with the longest common path prefix. Their
    lines are aligned by longest common subsequence. Shared lines are removed, along with content
    they separate from the article, such as comments. The remaining lines are joined by blank
    lines. A neighbour that contains the same article is skipped in favour of the other one.

    Comparison cannot detect menus and adverts that vary between pages, and would remove a
    paragraph that two articles happen to share. With ``trust_markup``, elements marked up as
    boilerplate are filtered out first, and prose in a declared article is never removed.

    Null or empty HTML produces empty text, and long pages are parsed in full. A page with no host,
    or the only page on its host, has no partner. Rows with null ids and duplicate rows are
    preserved. Equal URLs are ordered by hashes of the id and the HTML, and are spread across tasks
    even if those also tie. Other columns are ignored, and empty input produces empty output.
    """

    def parse_and_compress(markup: pa.StringArray) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        parsed = (parse_page(html, trust_markup).lines for html in markup.to_pylist())
        compressed = [
            compress(json.dumps(page, ensure_ascii=False).encode()) for page in parsed
        ]
        return pa.array(compressed, pa.binary())

    url = to_valid_utf8("url")
    tiebreaker = F.hex(xxhash64("page_id", url))
    key = concat(
        extract_host(url), lit("/"), extract_path(url), lit("\1"), tiebreaker
    ).alias("key")
    keyed = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        "html",
        key,
        F.hex(xxhash64("html")).alias("version"),
        lit(1).alias("size"),
    )
    num_ranges = max(get_shuffle_partitions(pages.sparkSession) // 2, 1)
    keyed, ranges = split_into_ranges(keyed, num_ranges, "version")
    sorted_df = (
        keyed.withColumn("lines", map_texts("html", parse_and_compress, pa.binary()))
        .drop("html", "size")
        .select("*", inline_outer(_target_partitions(col("key"), ranges)))
        .repartitionById(max(len(ranges), 1), "range")
        .sortWithinPartitions("key", "version")
    )
    return map_batches(
        sorted_df.select(*_PageRecord._fields), _compare_neighbours, _RESULT_SCHEMA
    )


def _target_partitions(key: Column, ranges: list[KeyRange]) -> Column:
    """Return a page's own partition, plus any adjacent partition whose boundary it lies on."""
    lower_bounds = [r.first for r in ranges[1:]]
    upper_bounds = [r.last for r in ranges[:-1]]

    def build_targets(range_id: Column) -> Column:
        def build_target(offset: int) -> Column:
            return struct(
                (range_id + offset).alias("range"), lit(offset == 0).alias("own")
            )

        is_first = key == get(constant_array(lower_bounds, "string"), range_id - 1)
        is_last = key == get(constant_array(upper_bounds, "string"), range_id)
        return array_compact(
            array(
                build_target(0),
                when(is_first, build_target(-1)),
                when(is_last, build_target(1)),
            )
        )

    return transform(array(range_index(key, lower_bounds)), build_targets)[0]


def _compare_neighbours(batches: Batches) -> Batches:
    def iter_results() -> Iterator[tuple]:
        prev_page = page = None
        for next_page in chain(_iter_page_records(batches), [None]):
            if page and page.own:
                yield _extract_page_text(
                    page,
                    [neighbour for neighbour in (prev_page, next_page) if neighbour],
                )
            prev_page, page = page, next_page

    rows = iter_results()
    while batch := list(islice(rows, _PAGES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=_RESULT_SCHEMA)


def _iter_page_records(batches: Batches) -> Iterator[_PageRecord]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for *fields, compressed in zip(
            *[column.to_pylist() for column in batch.columns], strict=True
        ):
            yield _PageRecord(
                *fields, list(map(Line._make, json.loads(decompress(compressed))))
            )


def _extract_page_text(page: _PageRecord, neighbours: list[_PageRecord]) -> tuple:
    page_lines, partner_url, shared_indices = (
        [line.text for line in page.lines],
        None,
        [],
    )
    candidates = [
        neighbour
        for neighbour in neighbours
        if page.host and neighbour.host == page.host
    ]
    for other in sorted(
        candidates, key=lambda candidate: -len(commonprefix([candidate.key, page.key]))
    ):
        other_lines = [line.text for line in other.lines]
        aligned_indices = find_shared_line_indices(page_lines, other_lines)
        if other_lines and not _is_duplicate_page(
            [page_lines[i] for i in aligned_indices], page_lines, other_lines
        ):
            partner_url, shared_indices = other.url, aligned_indices
            break
    article_lines = _select_article_lines(
        page.lines, {i for i in shared_indices if not page.lines[i].is_prose}
    )
    text = "\n\n".join(line.text for line in article_lines)
    return (
        page.page_id,
        page.url,
        text,
        partner_url,
        len(shared_indices),
        len(page_lines) - len(article_lines),
    )


def _select_article_lines(lines: list[Line], template_indices: set[int]) -> list[Line]:
    """Return the non-template lines, excluding those the template separates from the article.

    Template lines split the page into runs. The article starts with the first sufficiently long
    run at or after the title. It consists of the smallest element enclosing that run, plus other
    elements with the same container path.
    """
    index_groups = groupby(range(len(lines)), template_indices.__contains__)
    runs = [list(run) for is_template, run in index_groups if not is_template]
    if not runs:
        return []
    candidates = [(i, lines[i]) for i in chain(*runs)]
    title_index = next((i for i, line in candidates if line.is_title), 0)
    run_sizes = [
        (run, sum(len(lines[j].text) for j in run))
        for run in runs
        if run[-1] >= title_index
    ]
    max_size = max(size for _, size in run_sizes)
    main_run = next(run for run, size in run_sizes if size * _MAX_COMMENTS >= max_size)

    article_span = _find_enclosing_element(lines, main_run[0], main_run[-1] + 1)
    path = max((lines[i] for i in main_run), key=lambda line: len(line.text)).path
    return [
        line
        for i, line in candidates
        if i in article_span or line.path == path or line.is_title or line.is_prose
    ]


def _find_enclosing_element(lines: list[Line], start: int, end: int) -> range:
    """Return the line range of the smallest multi-line element containing ``lines[start:end]``."""
    depths = [-1, *[line.depth for line in lines[1:]], -1]
    depth = min(depths[start + 1 : end], default=max(depths[start], depths[end], 0))
    while depths[start] >= depth:
        start -= 1
    while depths[end] >= depth:
        end += 1
    return range(start, end)


def _is_duplicate_page(
    shared_lines: list[str], page_lines: list[str], other_lines: list[str]
) -> bool:
    """Return whether two pages share an article: most of their text and their longest line."""
    max_length = max(map(len, page_lines + other_lines))
    overlap = 2 * sum(map(len, shared_lines)) / sum(map(len, page_lines + other_lines))
    return overlap >= _DUPLICATE_OVERLAP_THRESHOLD and max_length in map(
        len, shared_lines
    )
