"""Generate synthetic URLs with labels that a classifier should be able to learn."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Words typical of gambling, adult, pharmacy, advertising, spam and piracy sites.
BLOCKED_WORDS = """
    bet bets betting casino gamble jackpot lottery poker roulette slots
    adult camgirl escort hookup nude porn sex xxx
    cheap meds pharmacy pills steroids viagra
    ads adserver affiliate banner clicks popup track tracker
    backlinks giveaway linkfarm payday phish scam spam
    crack keygen pirate torrent warez
""".split()
# Words typical of benign sites.
BENIGN_WORDS = """
    about academy archive article atlas books campus city code college community cooking council
    courses culture daily data design docs education energy events film forum foundation gallery
    garden guide health help history home institute journal kitchen law learn library magazine
    manual maps market math museum music nature news notes open papers photo physics press project
    radio recipes research school science shop society software sports story studio support
    theatre times tools travel tutorial university weather wiki world
""".split()

_SUBDOMAINS = ("", "", "www.", "www.", "blog.", "m.", "cdn.")
_DOMAINS = ("example.com", "example.net", "example.org", "test", "invalid")
_PATH_PREFIXES = ("", "", "de/", "en/", "es/", "fr/", "it/", "page/")
_PATH_SUFFIXES = ("", "", "/", ".html", ".php")


def generate_labelled_urls(
    spark: SparkSession, size: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate rows with a ``url`` and its ``blocked`` label.

    The two classes differ only by a blocked word in the host or path.
    """
    rng = random.Random(seed)
    labels = [i % 3 == 0 for i in range(size)]
    urls = [_generate_url(rng, is_blocked) for is_blocked in labels]
    return spark.createDataFrame(pa.table({"url": urls, "blocked": labels})).coalesce(1)


def _generate_url(rng: random.Random, is_blocked: bool) -> str:
    host_words = [_generate_benign_word(rng) for _ in range(rng.randint(1, 2))]
    slug_words = [_generate_benign_word(rng) for _ in range(rng.randint(0, 2))]
    slug_words.append(str(rng.randrange(10 ** rng.randint(1, 6))))
    if is_blocked:
        words = host_words if rng.random() < 0.7 else slug_words
        words[rng.randrange(len(words))] = rng.choice(BLOCKED_WORDS)
    subdomain, sep, domain, prefix, suffix = map(
        rng.choice,
        (_SUBDOMAINS, ("-", "-", ""), _DOMAINS, _PATH_PREFIXES, _PATH_SUFFIXES),
    )
    return f"https://{subdomain}{sep.join(host_words)}.{domain}/{prefix}{'-'.join(slug_words)}{suffix}"


def _generate_benign_word(rng: random.Random) -> str:
    """Return a benign word or a random string, so the model does not penalise unknown words."""
    if rng.random() < 0.6:
        return rng.choice(BENIGN_WORDS)
    return "".join(
        rng.choices(string.ascii_lowercase + "aeiou" * 2, k=rng.randint(3, 9))
    )
