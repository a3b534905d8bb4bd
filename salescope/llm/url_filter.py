"""Allow and block lists for urls, as one trie over hosts and paths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

Rule = tuple[str, str]  # (verdict, host and path), such as ("block", "example.org/en/")


class UrlTrie:
    """Rules by reversed host labels, then by whole path segments.

    The last segment of a rule's path may be the start of a url's segment, so
    it is kept at the node of the segments before it.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            *whole, last = (slash + path).split("/")
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node.setdefault(("host", label), {})
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            node.setdefault("ends", {}).setdefault(last, (len(rule), len(host), rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones, that with the longer host."""
        best = (0, -1, None, None)
        segments = path.split("/")
        hosts = [self.root]
        for label in reversed(host.split(".")):
            if (node := hosts[-1].get(("host", label))) is None:
                break
            hosts.append(node)
        for node in hosts:
            for segment in segments:
                for start, rule in node.get("ends", {}).items():
                    if segment.startswith(start):
                        best = max(best, rule, key=lambda found: found[:2])
                if (node := node.get(("path", segment))) is None:
                    break
        return None if best[2] is None else (best[2], best[3])


_LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Judge every url by the longest rule that fits its host and path.

    A rule is a verdict (``allow`` or ``block``) with a host and the start of a
    path. It fits its host, all subdomains, and every path that starts with its
    own. An allow entry longer than a block entry makes an exception to it, and
    the other way round. Urls that no rule fits get ``default``. The trie is
    broadcast; its size is that of ``rules``, which the caller holds in memory.

    Returns ``page_id, host, path, rule, verdict``, one row per row of
    ``pages``. A null url or one without ``://`` has an empty host and path. The
    same url always gets the same verdict.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.longest(*part) or (None, default) for part in parts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    *(pa.array([part[i] for part in parts], pa.string()) for i in (0, 1)),
                    *(pa.array([rule[i] for rule in found], pa.string()) for i in (0, 1)),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    urls = pages.select(pages[id_column].alias("page_id"), pages[url_column].alias("url"))
    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
