"""Generate a small synthetic training set for the PII tagger, for use when no labelled data is available.

All names, numbers and addresses are randomly generated. Each line places one PII value or hard negative between random
filler words, so that the tagger learns word shapes and cue words instead of memorising a vocabulary.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.runtime import frame_from_rows

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Templates for each PII kind, with the value in braces. # is a digit, ~ a word, ^ a capitalised word, ` a hex string.
PII_TEMPLATES = {
    "email": (
        "{~@~.com}",
        "{~.##@~#.~.org}",
        "mail {~_~@~.net}",
        "{~ [at] ~ [dot] com}",
        "{~(at)~(dot)org}",
        "{~.~ [at] ~.com}",
        "write to {~ at ~ dot com}",
        "{~ AT ~ DOT org}",
    ),
    "ip": ("{1##.##.#.1#}", "{##.1##.2##.1##}", "host {10.#.##.##}", "{1##.1##.##.#}"),
    "card": (
        "{################}",
        "~. {################} ^",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "card {#### ###### #####}",
        "card {###############}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "call {###.###.####}",
        "{+## ## #### ####}",
        "phone: {### ### ####}",
        "tel. {0## #######}",
        "{+###########}",
    ),
    "ssn": (
        "{###-##-####}",
        "SSN {###-##-####}",
        "SSN: {#########}",
        "social security number {### ## ####}",
    ),
    "name": (
        "Mr. {^ ^}",
        "Mrs. {^}",
        "Ms. {^ ^}",
        "Dr. {^ ^}",
        "Dr {^}",
        "Prof. {^ ^}",
        "my name is {^ ^}",
        "Name: {^ ^}",
        "Dear {^ ^},",
        "signed by {^ ^}",
        "contact {^ ^}",
    ),
    "address": (
        "{### ^ Street}",
        "{## ^ ^ Road}",
        "lives at {#### ^ Avenue}",
        "{# ^ Lane}",
        "{### ^ Drive}",
        "{#### ^ Boulevard}",
        "{## ^ Street}",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "CC BY-NC #.#.",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "$#,###.##",
    "#,###,###",
    "##.#%",
    "in ####",
    "(####)",
    "####-####",
    "pages ###-###",
    "#####",
    "######",
    "###",
    "## ~",
    "# ^ ~",
    "### ^ ~",
    "#### ^ ^",
    "order ########",
    "id ##########",
    "ISBN ###-#-##-######-#",
    "#.####",
    "# ## ### ##",
    'token = "`"',
    "`",
    "the ^ ^ ^",
    "^ ^",
    "is ^ ^",
    "by ^ ^",
    "^. ^. ^.",
    "^ ^ ^ ^ ^",
    "~ at ~ ~",
    "at ~. ^",
    "~ to ~ at ~",
    "www.~.com",
    "https://~.org/~",
    "[~]",
    "(~)",
    "~: ^ ^",
    "~_~",
    "~-~",
    "~'s",
    "@~",
    "the street ~",
    "the name of ^",
    "contact ~",
    "dear ~",
    "To. ^ ~",
    "Is. ^, ~",
    "In. ^ ^",
    "El ^ ~",
    "Of. ^.",
    "at at at at at at at at at at at at ~",
    "~. At At At At At At At At At At",
    "AT AT AT AT AT AT AT AT",
    "to to to to to at at at",
    "is is is is ^ ^",
    "by by by by ^ ^",
    "^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^",
    "~ dot ~",
    "~ com ~",
)
PUNCTUATION_NOISE = (
    "!!",
    " |",
    "***",
    "###",
    "$$$",
    "%%%",
    "&&&",
    "...",
    " -",
    ";",
    "?",
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).capitalize(),
        "`": lambda: rng.randbytes(rng.choice([4, 8, 20])).hex(),
    }
    return re.sub("[#~^`]", lambda match: generators[match[0]](), template)


def _filler_words(rng: random.Random, uppercase: bool, noise: str) -> list[str]:
    words, is_sentence_start = [], rng.random() < 0.3
    for _ in range(rng.randint(0, 6)):
        word = _random_word(rng)[: rng.choice([1, 2, 2, 9, 9, 9, 9])]
        word = (
            word.upper()
            if uppercase
            else word.capitalize() if is_sentence_start else word
        )
        punctuation = rng.choices(["", ",", "."], [6, 1, 2])[0]
        words.append(word + punctuation + noise)
        is_sentence_start = punctuation == "."
    return words


def example_rows(per_form: int = 12, seed: int = 0) -> list[tuple[str, list[dict]]]:
    """Generate `per_form` rows of `(text, spans)` for each PII template and hard negative template."""
    rng, rows = random.Random(seed), []
    templates = [
        (kind, template) for kind in PII_TEMPLATES for template in PII_TEMPLATES[kind]
    ] + [("", template + "{}") for template in HARD_NEGATIVE_TEMPLATES]
    for kind, template in templates * per_form:
        prefix, value, suffix = re.split("[{}]", _fill_template(template, rng))
        uppercase = rng.random() < 0.1
        noise = rng.choice(PUNCTUATION_NOISE) if rng.random() < 0.2 else ""
        before = " ".join([*_filler_words(rng, uppercase, noise), prefix])
        after = " ".join(
            [
                suffix + rng.choice(["", "", ",", "."]) + noise,
                *_filler_words(rng, uppercase, noise),
            ]
        )
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
            if kind
            else []
        )
        rows.append((before + value + after, spans))
    return rows


def starter_examples(spark: SparkSession) -> DataFrame:
    """Return the synthetic training examples as a DataFrame of `text, spans`."""
    return frame_from_rows(spark, example_rows(), EXAMPLES_SCHEMA)
