"""A small labelled dataset for training the URL filter until a team has its own labels.

The URLs are synthetic; any resemblance to a real site is coincidental. Both classes use the same host and path
patterns, so only the topic words distinguish them, regardless of their position in the host. Random, meaningless names
are labelled as allowed, so that unknown sites are allowed by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words typical of gambling, drug sales, adult content, advertising, scams and piracy.
BLOCKED_TOPICS = """
    casino poker bets betting slots jackpot lottery roulette bonus win
    pills pharmacy viagra steroids cheap discount replica
    adult xxx porn escort webcam hookup
    ads adserver track tracker click popup banner affiliate backlinks spam
    free prize giveaway payday loans forex warez crack torrent keygen
""".split()

# Words typical of reference, news, science, public and hobby sites.
ALLOWED_TOPICS = """
    wiki encyclopedia dictionary library archive museum history atlas
    news journal herald tribune gazette weather review magazine
    science research institute university college mathematics physics biology earth health
    council national foundation association community transport northern southern
    docs manual developer forum theatre literature music garden recipes travel outdoors photography
""".split()

_CONSONANTS = "b c d f g h k l m n p r s t v w z ch sh th st nd".split()
_VOWELS = "a e i o u ea ou io".split()
_SCHEMES = ["http://", "https://"]
_SUBDOMAINS = ["", "www.", "m.", "blog.", "shop.", "en."]
_WORD_SEPARATORS = ["", "-", "."]
_DOMAINS = ".com .net .org .info .io .de .fr .es .co.uk .com.au .example.com .example.net .example.org".split()
_PATH_PREFIXES = ["/", "/en/", "/de/", "/es/", "/fr/", "/page/", "/2024/05/"]
_PATH_SUFFIXES = ["", "/", ".html", ".php"]


def generate_starter_urls(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate rows with a synthetic `url` and a `blocked` label, which is true for a third of them."""

    def random_int(seed: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(upper_bound)).cast("int")

    def choice(seed: str, options: list[str]) -> Column:
        return F.get(F.lit(options), random_int(seed, len(options)))

    def random_word(seed: str) -> Column:
        return F.concat(
            *(
                choice(f"{seed} {n}", _VOWELS if n % 2 else _CONSONANTS)
                for n in range(5)
            )
        )

    def random_topic(seed: str) -> Column:
        allowed_word = F.when(
            F.col("id") % 3 == 1, choice(seed, ALLOWED_TOPICS)
        ).otherwise(random_word(seed))
        return F.when(is_blocked, choice(seed, BLOCKED_TOPICS)).otherwise(allowed_word)

    is_blocked = F.col("id") % 3 == 0
    # A site name is a topic word, optionally preceded or followed by a second topic word or a random word.
    extra_word = F.get(
        F.array(F.lit(None), random_topic("second"), random_word("brand")),
        random_int("partner", 3),
    )
    is_topic_first = random_int("order", 2) == 0
    words = (
        F.when(~is_topic_first, extra_word),
        random_topic("first"),
        F.when(is_topic_first, extra_word),
    )
    name = F.call_function("concat_ws", choice("joiner", _WORD_SEPARATORS), *words)
    slug = F.when(random_int("is named", 4) == 0, random_topic("leaf")).otherwise(
        random_int("number", 100_000).cast("string")
    )
    path = F.concat(
        choice("folder", _PATH_PREFIXES), slug, choice("ending", _PATH_SUFFIXES)
    )
    path = F.when(random_int("is home", 4) == 0, "/").otherwise(path)
    url = F.concat(
        choice("scheme", _SCHEMES),
        choice("subdomain", _SUBDOMAINS),
        name,
        choice("domain", _DOMAINS),
        path,
    )
    return spark.range(n_rows, numPartitions=1).select(
        url.alias("url"), is_blocked.alias("blocked")
    )
