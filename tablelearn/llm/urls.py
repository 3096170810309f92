"""URL filter: policy rules first, then a character language-model ratio for all other URLs.

Two smoothed Markov models of variable order learn what the names in accepted
and rejected URLs look like: the parts of the host between dots and those of the
path between slashes.  A URL is blocked where the rejected model explains a name
of its host, or all of its names together, better per character than a
calibrated limit.  Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table, written

#: Site policy of the registered job: host and path, and the verdict for what lies below them.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Examples of names in URLs of unwanted sites.
REJECTED_NAMES = tuple("""
    888casino ad-tracker adclick ads ads-network adserver adtrack adult-movies adultdating adzone allslots anabolic-steroids baccarat
    banner-ads best-viagra bestbets betonline bets betsite betting-tips bigbets bigcasinos bingo-bonus blackjack bookmakers buy-cialis
    buy-viagra buyfollowers camgirls cash-bonus casino casino-bonus casinoroyal cheap-cialis cheap-meds cheap-viagra clicktrack
    cracked-games credit-loans-fast diet-pills discount-pharmacy doubleclick earn-money-fast escorts fake-watches fast-cash
    fastpayday free-casino free-pills free-porn free-sex free-slots free-spins freebets freexxx gamble gamblers gambling
    get-rich-quick girls-live hentai hot-singles hotbabes hotgirls hotsex jackpot jackpot-city keygen levitra livesex lottery-winner
    luckyslots malware milf no-prescription nude-girls nudes online-casino online-gambling online-pharmacy online-poker onlinebets
    onlinepills painkillers payday-loans pharmacy-pills phishing pills pills-online pillstore pillz poker poker-room pokerbet
    pokerclub pokerstars pokerzone pokies popads popunder porn porno pornpics pornsite pornstar porntube pornvideos replica-bags
    replica-watches roulette sexcams sexshop sexsite sexy-girls slot-machine slotgames slotmachines slots slots-online slotsclub spam
    spam-links spambot sports-betting steroids-shop trackers tracking-pixel tramadol valium-online viagra viagra-online viagra-store
    viagrashop vicodin warez weight-loss-pills win-big-casino win-cash win-money winbig xanax xxx xxx-videos xxxmovies""".split())
#: Examples of names in URLs of all kinds of other sites.
ACCEPTED_NAMES = tuple("""
    about academy account adelaide advertising-standards alphabet answers archive art-history articles author background baking bank
    basketball biology blog books bookshop business cakes calendar category chemistry city-council classroom college community company
    computing cooking courses cracker-barrel crackling culture data-science default design developer dictionary docs download
    economics education encyclopedia engineering english essex events example family farm-shop festival field finance football forum
    gallery garden geography government guides health help history home hospital hotel html images index institute internet intranet
    journal kitchen language law learn library literature local magazine mail main maps mathematics medicine members mobile museum
    music nature network news newspaper notebook notes office olympic-games online open-source page parents park people philosophy
    photos physics planet podcast policy politics press privacy products programming projects public-health publications questions
    racetrack radio railway recipes reports research resources review running school science search section services shop site society
    software soundtracks sports statistics stories student-union support teacher technology terms theatre topics town-hall
    track-record tracks training translation travel tutorial university update users video village volunteers weather web website wiki
    wildlife window winter workshop world writing zoology""".split())
#: Characters a prediction may look back on, at most.
ORDER = 4
#: Share of accepted names, kept from the models, that the calibrated limit may block.
FALSE_BLOCKS = 0.1
#: Least limit: a name must be this much likelier, per character and as a logarithm, among rejected ones.
LEAST_LIMIT = 0.75
LARGEST_ALPHABET = 256


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule (``host/path``) that covers the host or a parent domain and begins the path; else null.

    Meant for a policy of tens of rules, which become one expression.
    """
    found = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        name, _, start = rule.partition("/")
        fits = (F.col(host) == name) | F.endswith(host, F.lit("." + name))
        found.append(F.when(fits & F.startswith(path, F.lit("/" + start)), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(shapes: DataFrame) -> DataFrame:
    """Every character of each shape with up to ``ORDER`` characters before it; ``^`` marks the start."""
    marked = F.concat(F.lit("^" * ORDER), "shape")
    return shapes.select("*", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("shape")), lambda i: F.substring(marked, i, F.lit(ORDER + 1)))).alias("gram"))


def log_ratios(shapes: DataFrame) -> DataFrame:
    """Length-normalised log-likelihood difference (rejected minus accepted) of each distinct ``shape``.

    ``shapes`` has ``shape``, ``accepted`` and ``rejected`` (example counts).
    Each model predicts a character from the longest context it has seen and
    mixes in shorter ones by the number of different characters that followed
    (Witten-Bell smoothing), down to an even spread over the alphabet.
    """
    each = written(_grams(shapes), "url_grams")
    # Every order below counts these again, so they are written once.
    sums = written(each.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "url_gram_counts")
    scored = sums.select("gram").withColumns({"p_accepted": F.lit(1 / LARGEST_ALPHABET), "p_rejected": F.lit(1 / LARGEST_ALPHABET)})
    for order in range(ORDER + 1):
        name, before = f"g{order}", f"c{order}"
        grams = sums.groupBy(F.right("gram", F.lit(order + 1)).alias(name)).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        contexts = grams.groupBy(F.substring(name, 1, order).alias(before)).agg(*(
            agg.alias(f"{what}_{kind}") for kind in ("accepted", "rejected")
            for what, agg in (("n", F.sum(kind)), ("kinds", F.count_if(F.col(kind) > 0)))))
        known = grams.withColumn(before, F.substring(name, 1, order)).join(contexts, before).drop(before)
        scored = scored.withColumn(name, F.right("gram", F.lit(order + 1))).join(known, name)
        mixed = {f"p_{k}": F.when(F.col(f"n_{k}") > 0, (F.col(k) + F.col(f"kinds_{k}") * F.col(f"p_{k}"))
                                  / (F.col(f"n_{k}") + F.col(f"kinds_{k}"))).otherwise(F.col(f"p_{k}"))
                 for k in ("accepted", "rejected")}
        scored = scored.withColumns(mixed).select("gram", "p_accepted", "p_rejected")
    ratio = scored.select("gram", (F.log("p_rejected") - F.log("p_accepted")).alias("ratio"))
    return each.join(ratio, "gram").groupBy("shape").agg(F.avg("ratio").alias("ratio"))


def _with_ratio(names: DataFrame) -> DataFrame:
    """Add ``ratio`` to each distinct ``name``; its end counts as a character."""
    marked = names.withColumn("shape", F.concat("name", F.lit("$")))
    return written(marked.join(log_ratios(marked.select("shape", "accepted", "rejected")), "shape").drop("shape"), "url_ratios")


def judge_urls(pages: DataFrame, rules: dict[str, str], rejected: tuple[str, ...] = REJECTED_NAMES,
               accepted: tuple[str, ...] = ACCEPTED_NAMES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``ratio`` to the ``page_id`` and ``url`` of every row.

    A rule decides where one fits.  All other URLs are blocked if the
    log-likelihood difference of the most suspicious name in their host, or of all
    names together, is above the calibrated limit; ``ratio`` is the larger one.
    So a path alone, which may well be about pills or tracks, needs a host that
    does not speak for it.  The models start from the examples ``rejected`` and
    ``accepted``.  Names of the table that these first models find likelier among
    accepted ones then join the accepted examples, so the models learn what
    ordinary names look like here.  Each distinct name counts once: a busy site
    weighs no more than others, and repeated rows change nothing.

    Null and malformed URLs, and those without three letters in a row, have no
    names and are allowed.  An empty table gives no rows.
    """
    spark = pages.sparkSession
    host, path = host_and_path()
    shape = F.regexp_replace(F.concat(F.lower("host"), F.lower("path")), r"\d+", "0")

    def names(part: str) -> Column:
        return F.array_distinct(F.filter(F.split(F.regexp_extract("shape", part, 1), "[./]+"), lambda x: x.rlike(r"\p{L}{3}")))

    rows = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
            .withColumns({"rule": matching_rule(rules), "shape": shape}))
    hosts = names("^([^/]*)")
    shapes = written(rows.filter("shape <> ''").select("shape").distinct().select(
        "shape", hosts.alias("hosts"), F.explode(F.array_union(hosts, names("(/.*)"))).alias("name")).select(
        "shape", "name", F.array_contains("hosts", F.col("name")).alias("in_host")), "url_names")

    def given(examples: tuple[str, ...], accept: int) -> DataFrame:
        return spark.range(1).select(F.explode(F.array(*map(F.lit, examples))).alias("name"), F.lit(accept).alias("accepted"),
                                     F.lit(1 - accept).alias("rejected"))

    none = F.lit(0)
    known = (shapes.select("name", none.alias("accepted"), none.alias("rejected")).union(given(accepted, 1)).union(given(rejected, 0))
             .groupBy("name").agg(F.max("accepted").alias("accepted"), F.max("rejected").alias("rejected")))
    ordinary = (F.col("rejected") == 0) & ((F.col("accepted") == 1) | (F.col("ratio") < 0))
    kept_back = F.pmod(F.xxhash64("name"), F.lit(5)) == 0
    ratios = _with_ratio(_with_ratio(known).select(
        "name", (ordinary & ~kept_back).cast("int").alias("accepted"), "rejected", (ordinary & kept_back).alias("kept_back")))
    limit = ratios.filter("kept_back").agg(F.percentile_approx("ratio", 1 - FALSE_BLOCKS)).first()[0]
    size = F.length("name") + 1
    worst = shapes.join(ratios, "name").groupBy("shape").agg(F.greatest(
        F.max(F.when(F.col("in_host"), F.col("ratio"))), F.sum(F.col("ratio") * size) / F.sum(size)).alias("ratio"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    by_rule = F.when(F.col("rule").isNotNull(), F.element_at(verdicts, F.col("rule"))) if rules else F.lit(None)
    return rows.join(worst, "shape", "left").select("page_id", "url", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("ratio") > max(limit or 0.0, LEAST_LIMIT), "block").otherwise("allow")).alias("verdict"), "ratio")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES).drop("url")
