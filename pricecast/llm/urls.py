"""URL filtering that follows redirects and canonical links.

Rules decide the addresses they fit.  An address without a rule takes over the
decision of its aliases: pages that redirect to it or name it as canonical, in
either direction and over any number of steps.  Among aliases an explicit allow
comes before a block.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.once import with_column_once
from pricecast.llm.components import connected_components
from pricecast.operators.joins import join_on_keys
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched as a whole, so that tags quoted in them are passed over.
_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)|<(?:link|meta)\b[^>]*>"
_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The lower-cased part between ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Host, path and query: what two urls of the same page share."""
    rest = F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1)
    return F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest))


def _attribute(tag: Column, name: str) -> Column:
    pattern = rf"(?is)[\s\"']{name}{_VALUE}"
    value = F.concat(*[F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)])
    return F.replace(F.trim(value), F.lit("&amp;"), F.lit("&"))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    closed = F.when(last.isin(".", ".."), F.concat(taken, F.array(F.lit("")))).otherwise(taken)
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), F.array_join(closed, "/")).otherwise(path)


def _resolved(target: Column, url: Column) -> Column:
    """An absolute http or https url for a link target found on the page ``url``; else null."""
    scheme, host, path = F.lower(F.substring_index(url, "://", 1)), host_of(url), path_of(url)
    start = F.concat(scheme, F.lit("://"), host)
    folder = F.concat(F.regexp_replace(path, "/[^/]*$", ""), F.lit("/"))
    steps, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, r"[?#][\s\S]*$", 0)
    return (
        F.when(target == "", F.lit(None))
        .when(target.rlike("(?i)^https?://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("/"), F.concat(start, _without_dots(steps), rest))
        .when(target.startswith("?"), F.concat(start, path, target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(start, _without_dots(F.concat(folder, steps)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` for every canonical link and immediate redirect in ``html``.

    A redirect is immediate when its delay is 0.  Tags in comments and scripts don't count.
    """
    tags = pages.filter(F.col("html").rlike("(?i)canonical|refresh")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0))).alias("tag")
    ).filter(F.col("tag").rlike("(?i)^<(link|meta)"))
    names = ("rel", "href", "http-equiv", "content")
    read = with_column_once(tags, "said", F.struct(*[_attribute(F.col("tag"), n).alias(n.replace("-", "_")) for n in names]))
    said, is_link = F.col("said"), F.col("tag").rlike("(?i)^<link")
    refresh = r"""(?i)^0*(?:\.\d*)?\s*[;,\s]\s*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|([^'"].*))"""
    redirect = F.concat(*[F.regexp_extract(said["content"], refresh, k) for k in (1, 2, 3)])
    target = (
        F.when(is_link & F.lower(said["rel"]).rlike(r"(^|\s)canonical(\s|$)"), said["href"])
        .when(~is_link & (F.lower(said["http_equiv"]) == "refresh"), F.trim(redirect))
    )
    named = with_column_once(read.select("url", target.alias("named")), "target", _resolved(F.col("named"), F.col("url")))
    return named.filter("target IS NOT NULL").select("url", "target")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each (``host``, ``path``): ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the path starts with the rule's.  Addresses without a fitting
    rule are left out.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    candidates = addresses.withColumn("suffix", F.explode(suffixes))
    named = rules.select(
        F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict", F.concat("host", "path").alias("rule")
    )
    fitting = join_on_keys(candidates, named, ["suffix"], right_rows=rules.count()).filter(
        F.expr("startswith(path, start)")
    )
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return fitting.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict")


def _placed(urls: DataFrame) -> DataFrame:
    """The rows of ``urls`` that have a host, with ``host``, ``path`` and ``address``."""
    url = F.col("url")
    placed = urls.select("*", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    return placed.filter("host <> ''")


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each (``page_id``, ``url``, ``html``) row.

    The verdict is that of the longest fitting rule.  Without one, aliases decide:
    ``allow`` if one is explicitly allowed, else ``block`` if one is blocked, else
    ``allow``.  Urls that are null or have no ``://`` have no host, rule or alias.
    Repeated rows are judged each, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    links = reliable_checkpoint(
        alias_links(pages).filter((host_of(F.col("url")) != "") & (host_of(F.col("target")) != "")).distinct()
    )
    ends = _placed(links.select("url").union(links.select("target"))).drop("url").distinct()
    own = _placed(pages.select("page_id", "url")).drop("url")
    decided = reliable_checkpoint(fitting_rules(own.select("host", "path").union(ends.select("host", "path")).distinct(), rules))

    aliases = connected_components(links.select(address_of(F.col("url")), address_of(F.col("target"))))
    members = aliases.join(ends.withColumnRenamed("address", "node"), "node").join(decided, ["host", "path"])
    groups = members.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow comes before block
    taken_over = aliases.join(groups, "component").select(F.col("node").alias("address"), "alias_verdict")
    judged = own.join(decided, ["host", "path"], "left").join(taken_over, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict")
    )
    # Pages without a host share an empty one, so they stay out of the joins.
    none = F.lit("")
    without = pages.filter(F.coalesce(host_of(F.col("url")), none) == "").select(
        "page_id", none.alias("host"), F.coalesce(path_of(F.col("url")), none).alias("path"),
        F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"),
    )
    return judged.union(without)


def _exact_address(url: Column) -> Column:
    """Scheme, host, path and query: what stays of an address without its fragment."""
    return F.concat(F.lower(F.substring_index(url, "://", 1)), F.lit("://"), address_of(url))


def alias_groups(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``group_id`` of each (``page_id``, ``url``, ``html``) row.

    Pages are one group when they have the same address, when one names the other's as
    canonical or redirects to it at once, or when both name a third, over any number of
    steps.  The group is called by its smallest ``page_id``.  A page without a url is on
    its own.
    """
    url = F.col("url")
    own = pages.filter("url IS NOT NULL").select("page_id", _exact_address(url).alias("address"))
    links = alias_links(pages).select(_exact_address(url).alias("a"), _exact_address(F.col("target")).alias("b"))
    component = connected_components(links).withColumnRenamed("node", "address")
    # The smallest id of each address first, so that a busy one is a single row from there on.
    smallest = own.groupBy("address").agg(F.min("page_id").alias("first_id")).join(component, "address", "left").select(
        "address", "first_id", F.coalesce("component", "address").alias("component")
    )
    groups = smallest.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = smallest.join(groups, "component").select("address", "group_id")
    alone = pages.filter("url IS NULL").select("page_id", F.col("page_id").alias("group_id"))
    return own.join(named, "address").select("page_id", "group_id").union(alone)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (host, path, verdict) tuples."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


#: Host and path prefixes that are kept out of, or expressly let into, the corpus.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the site rules and by what their aliases are."""
    return filter_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, SITE_RULES))


def group_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages of listing sites are the same page under different addresses."""
    return alias_groups(read_table(spark, tables_dir, "linked_pages"))
