"""URL allowlists and blocklists, stored as a trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import decode_strings
from editpulse.llm.columns import unpack_row, pack_row

ALLOW, BLOCK = "allow", "block"

# Every task loads the whole trie, at up to 400 bytes per node. Larger rule sets are rejected.
MAX_NODES = 2_000_000

# Nodes are keyed by host label or path segment. Neither contains a slash, so these sentinel keys
# cannot collide: _PATHS links a host to its paths, _RULES to the rules ending in the next segment.
_PATHS, _RULES = "/paths", "/rules"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """The trie of pairs such as ``("block", "example.org/ads/")``."""
    trie, num_nodes = {}, 0
    for verdict, pattern in rules:
        host, slash, path = pattern.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"Not a rule: {verdict} {pattern}")
        host = host.translate(_ASCII_TO_LOWER)
        *segments, segment_prefix = (slash + path).split("/")
        node = trie
        for key in [*reversed(host.split(".")), _PATHS, *segments, _RULES]:
            num_nodes += key not in node
            node = node.setdefault(key, {})
        num_nodes += segment_prefix not in node
        if num_nodes > MAX_NODES:
            raise ValueError(
                f"The rules need more than {MAX_NODES} nodes, too many to broadcast"
            )
        precedence = len(pattern), verdict == BLOCK, len(host)
        rule = precedence, host + slash + path, verdict
        node[segment_prefix] = max(rule, node.get(segment_prefix, rule))
    return trie


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in path.split("/"):
            if node is None:
                break
            if rules := node.get(_RULES):
                # A rule may end mid-segment. Scan the rules or the prefixes, whichever are fewer.
                lengths = range(len(segment) + 1)
                candidates = (
                    rules
                    if len(rules) < len(lengths)
                    else (segment[:length] for length in lengths)
                )
                yield from (
                    rules[x] for x in candidates if x in rules and segment.startswith(x)
                )
            node = node.get(segment)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding any query or fragment.

    The host is ASCII-lowercased and retains any user name or port. Both values are empty if the
    URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    *,
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins; ties prefer a block rule, then the longer host. If no rule matches, as for a
    null URL, ``rule`` is null and the verdict is ``default``. The four columns overwrite existing
    columns of the same name. Rows are evaluated independently, without a shuffle.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    match_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @F.arrow_udf("rule string, verdict string")
    def longest_match_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches_per_url = (
            _iter_matching_rules(trie.value, *url)
            for url in zip(decode_strings(hosts), decode_strings(paths))
        )
        return pa.array(
            [
                max(matches, default=(0, None, default))[1:]
                for matches in matches_per_url
            ],
            match_type,
        )

    host, path = parse_host_and_path(url)
    parsed = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    with_verdict = parsed.withColumn("match", longest_match_udf("host", "path")).select(
        "*", "match.*"
    )
    return unpack_row(with_verdict, "host", "path", "rule", "verdict")
