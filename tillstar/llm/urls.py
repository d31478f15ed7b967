"""URL allow and block rules, matched through an inverted index of their rarest literal tokens.

Each rule is indexed by one token that every matching URL must contain: the one that occurs in the
fewest input URLs. Joining on a URL's tokens yields a few candidate rules, and only those are run as
regular expressions. Rules are also a DataFrame, and matching uses only built-in Spark functions.

Patterns use browser filter list syntax. They are matched case-sensitively against the part of the
URL after `://`, with the host lowercased:

    ||example.com/en/    `||` anchors at the start of the host or of one of its labels
    ^casino^             `^` matches one non-alphanumeric character, or either end of the URL
    /ads/*.gif|          `*` is a wildcard, and a trailing `|` anchors at the end
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from tillstar.llm.corpus import ascii_lower, sanitize_text
from tillstar.operators.bloom import possibly_in
from tillstar.operators.joins import lookup_join
from tillstar.schemas import INT, TEXT, columns
from tillstar.scratch import Workspace, materialize
from tillstar.session import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = columns(action=TEXT, pattern=TEXT, priority=INT)

# Keywords that indicate gambling, pharmacy and adult spam, and extensions of non-text files.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
BINARY_EXTENSIONS = ("apk", "dmg", "exe", "iso", "msi", "torrent")

Rule = tuple[str, str, int]

# Sentinel added to every URL, so a rule with no complete literal token is tested against all URLs.
_ANY_TOKEN = ""


def site_rule(action: str, site: str, priority: int = 1) -> Rule:
    """Build a rule for `host/path` that matches the path prefix on the host and its subdomains."""
    return action, f"||{site}", priority


def spam_rules(priority: int = 0) -> list[Rule]:
    """Return a starter blocklist, which site rules override by default."""
    patterns = [f"^{word}^" for word in SPAM_WORDS] + [
        f"/*.{ext}|" for ext in BINARY_EXTENSIONS
    ]
    return [(BLOCK, pattern, priority) for pattern in patterns]


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return create_local_dataframe(spark, rules, RULE_SCHEMA)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the matched `pattern` and `verdict` for each row.

    `rules` has `action`, `pattern` and `priority` columns. Matching rules are ranked by highest
    priority, then longest pattern, then block over allow. If none matches, the pattern is null and
    the verdict is `default`. A URL that is null or has no `://` gets an empty host and path.
    Rules without a pattern or action are ignored, and duplicate rows all get the same verdict.
    """
    parsed = pages.select("page_id", "url", *_parse_url(sanitize_text("url")))
    with Workspace(pages.sparkSession) as workspace:
        targets = workspace.save(parsed.select("target").distinct())
        tokens = targets.select(
            "target", explode(_tokenize_url("target")).alias("token")
        )
        index = workspace.save(_build_token_index(_compile_rules(rules), tokens))
        tokens = possibly_in(tokens, "token", index.select("token"))
        precedence = struct("priority", length("pattern"), "action", "pattern")
        best_matches = materialize(
            lookup_join(tokens, index, ["token"], "inner")
            .filter(regexp_like("target", col("regex")))
            .groupBy("target")
            .agg(F.max(precedence).alias("rule"))
            .select("target", "rule.pattern", "rule.action")
        )
    verdict = coalesce("action", lit(default)).alias("verdict")
    classified = lookup_join(parsed, best_matches, ["target"])
    return classified.select("page_id", "url", "host", "path", "pattern", verdict)


def _parse_url(url: Column) -> list[Column]:
    """Extract the `host`, the `path` and the `target` that patterns are matched against."""
    url_regex = r"(?s)://([^/?#]*)([^?#]*)(.*)"
    host, path, rest = (regexp_extract(url, url_regex, group) for group in (1, 2, 3))
    host = ascii_lower(host)
    return [
        host.alias("host"),
        path.alias("path"),
        concat(host, path, rest).alias("target"),
    ]


def _tokenize_url(target_col: str) -> Column:
    tokens = regexp_extract_all(target_col, lit("[A-Za-z0-9]+"), 0)
    return array_union(tokens, array(lit(_ANY_TOKEN)))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a `regex`, with one row per candidate index `token`."""
    pattern = col("pattern")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("*"), lit(".*"))
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    prefix = when(pattern.startswith("||"), r"(?s)\A(?:[^/?#]*\.)?").otherwise("(?s)")
    suffix = when(pattern.endswith("|"), r"\z").otherwise("")
    # A word next to a wildcard or an unanchored end may match only part of a URL token.
    whole_token_regex = lit("(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")
    tokens = array_distinct(regexp_extract_all(pattern, whole_token_regex, 0))
    return (
        rules.select(*RULE_SCHEMA.names)
        .filter((pattern != "") & col("action").isNotNull())
        .withColumn("regex", concat(prefix, body, suffix))
        .withColumn("token", explode_outer(tokens))
        .fillna({"token": _ANY_TOKEN, "priority": 0})
    )


def _build_token_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and index each by its token that occurs in the fewest URLs."""
    token_counts = (
        possibly_in(url_tokens, "token", rules.select("token")).groupBy("token").count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        lookup_join(rules, token_counts, ["token"])
        .groupBy(*RULE_SCHEMA.names, "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )
