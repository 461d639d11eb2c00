"""URL filters: rules by host and path first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path. It learns from
a small table of labelled addresses, such as the one below; pass your own for another domain.
"""

from __future__ import annotations

import math
import re
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.lake import read_table

#: Addresses to block: gambling, pills, adult pages, trackers, link farms, cheap loans. Made up in the style of such sites.
BLOCKED_EXAMPLES = """
casino-royal.com/en/4410 www.best-casino.net/de/77.html online-casino.org/slots m.casinoking.com/fr/2051/ win-casino.com/en/930
free-slots.net/es/118 slots-win.com/en/7 big-win.org/lottery jackpot-win.com/de/5120 www.lucky-win.net/fr/33.html
free-bets.net/today m.sport-bets.com/en/6201 bets-online.org/en/19 bestbets.com/fr/840/ www.bet-now.net/es/72
poker-room.com/en/3305 blog.poker-online.net/de/41 free-poker.org/fr/9
cheap-pills.net/buy www.pills-online.com/en/512 buy-pills.org/de/8800 cheap-viagra.com/fr/61/ viagra-shop.net/es/4021
online-pharmacy-cheap.com/en/14 m.diet-pills.com/en/950.html cheap-meds.net/de/37
adult-videos.com/en/2207 www.adult-chat.net/fr/15 xxx-adult.org/de/660 free-xxx.com/es/81.html m.hot-adult.com/en/4 sex-cams.net/en/3919
adult-x.org/en/58 porn-tube.com/fr/707/ x-videos-adult.net/en/29
ads-server.com/click m.track-ads.net/en/831 ads.tracker.com/de/5 ad-track.org/fr/6114 www.click-track.com/en/90 tracking-ads.net/es/17/
popup-ads.com/en/7702 adserve.net/banner
spam-mail.com/en/36 www.spam-links.net/de/1400 link-farm.com/fr/22.html seo-farm.net/en/640 m.content-farm.org/es/5 farm-links.com/en/8123
cheap-loans.com/apply fast-loans.net/en/71 www.payday-cash.org/de/349 free-money.com/fr/12/ earn-cash-fast.net/en/5550
cheap-replica.com/en/208 replica-bags.net/fr/94 m.free-crack.com/de/3001 warez-free.net/en/16
free-gift-cards.com/en/47.html win-prize.net/es/820 get-rich-quick.com/en/6 www.cheap-followers.net/de/955
""".split()

#: Addresses to allow. Made up in the style of ordinary sites, with invented names among them.
ALLOWED_EXAMPLES = """
www.citylibrary.org/opening-hours news.dailyherald.com/en/2041 blog.gardener.net/roses/ university.org/en/courses
www.museum.org/fr/visites history.net/articles/77 weather.com/de/berlin cooking.org/recipes/12.html
m.thestation.com/en/551 blog.thornton.net/fr/903 www.theatre.org/es/310 thinking.com/de/88/ theory.net/en/4471
thermal.org/en/31.html www.therapist.com/fr/5521 thesis.net/es/720/ tradition.com/en/9002 station.org/de/12
motion.net/en/663 nation.com/fr/1200.html edition.org/en/48 fiction.com/es/3017 m.action.org/en/8
blog.hanover.com/de/4413 ingrid.net/en/29 thendor.org/en/2201 anderth.com/fr/19.html ontheer.net/de/834 erthan.org/es/55
reinthe.com/en/7310 m.whands.org/en/120 www.stinger.com/en/6104 blog.oration.net/fr/73 heonre.org/en/981
leverre.com/fr/44 maison.net/fr/2210 lavieille.org/fr/5 jardin.com/fr/801.html montagne.org/fr/33
buchhandel.com/de/71 zeitung.net/de/9914 verein.org/de/308 rathaus.com/de/15.html schule.net/de/620
ciudad.com/es/42 biblioteca.org/es/7001 escuela.net/es/18.html mercado.com/es/350 cocina.org/es/96
www.hospital.org/departments health.net/en/sleep doctors.com/en/410 law.org/en/civil parliament.org/en/debates
science.com/en/physics/20 maths.net/en/proofs astronomy.org/en/5123 birds.net/en/species/9 rivers.org/en/maps
football.com/en/results cycling.net/fr/tours chess.org/en/openings running.com/de/termine
music.org/en/concerts painting.net/en/oils cinema.com/fr/films radio.org/de/programm poems.net/es/antologia
python.org/docs/tutorial compilers.net/en/parsing wiki.physics.org/en/optics forum.linux.net/en/2204 docs.maps.com/en/api
farmers-market.org/en/apples addresses.net/en/street letters.com/en/archive better-homes.org/en/windows
windmills.net/en/history trackside.org/en/trains www.betterton.com/en/village adelaide.org/en/parks
""".split()

FEATURES = 1 << 14
_NGRAMS = (2, 3, 4, 5)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains, and all paths that start like the rule's."""

    verdict: str
    host: str
    path: str


#: What the page filter lets through or stops whatever the classifier says.
PAGE_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def rule_for(rules: list[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule, as text like ``example.net/en/``, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def features(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams of the host without its last label, and of the path without digits."""
    named = host.rpartition(".")[0] or host
    parts = [(kind, f"^{text}$") for kind, text in (("h", named), ("p", re.sub(r"[0-9]+", "0", path))) if text]
    grams = {f"{kind}{text[i : i + n]}" for kind, text in parts for n in _NGRAMS for i in range(len(text) - n + 1)}
    return np.unique([zlib.crc32(g.encode("utf-8", "replace")) % FEATURES for g in grams]).astype(np.int64)


class UrlModel(NamedTuple):
    weights: np.ndarray
    start: float

    def probability(self, host: str, path: str) -> float:
        """Probability that the address should be blocked."""
        values = self.weights[features(host, path)]
        known = np.count_nonzero(values)  # n-grams that no example has say nothing either way
        if not known:
            return 0.0
        odds = self.start + float(values.sum()) / math.sqrt(known)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train(examples: list[tuple[str, str, int]], epochs: int = 60, rate: float = 0.5, penalty: float = 1e-4) -> UrlModel:
    """Fit ``(host, path, blocked)`` examples by stochastic gradient descent, the same way every time."""
    random = np.random.default_rng(11)
    rows = [(features(host, path), blocked) for host, path, blocked in examples]
    weights, start = np.zeros(FEATURES), 0.0
    for epoch in range(epochs):
        pace = rate / (1 + epoch / 10)
        for at in random.permutation(len(rows)):
            found, blocked = rows[at]
            size = math.sqrt(len(found)) or 1.0
            error = 1 / (1 + math.exp(-(start + weights[found].sum() / size))) - blocked
            weights[found] -= pace * (error / size + penalty * weights[found])
            start -= 0.1 * pace * error
    return UrlModel(weights, start)


def labelled_examples() -> list[tuple[str, str, int]]:
    """The built-in labelled addresses as ``(host, path, blocked)``."""
    both = [(url, 1) for url in BLOCKED_EXAMPLES] + [(url, 0) for url in ALLOWED_EXAMPLES]
    return [(url.partition("/")[0], "/" + url.partition("/")[2], blocked) for url, blocked in both]


def judge(pages: DataFrame, rules: list[UrlRule], model: UrlModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every address.

    The classifier speaks only where no rule fits. Null and malformed addresses have an empty host
    and nothing to judge, so they are allowed.
    """

    @F.pandas_udf("boolean")
    def is_blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.probability(*parts) >= 0.5 for parts in zip(hosts, paths, strict=True)], dtype=bool)

    host, path = url_parts(F.col(url_col))
    parts = pages.select(id_col, host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(rules, F.col("host"), F.col("path"))
    learned = F.when(is_blocked("host", "path"), "block").otherwise("allow")
    return parts.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the address of every page."""
    return judge(read_table(spark, data_dir, "pages"), PAGE_RULES, train(labelled_examples()))
