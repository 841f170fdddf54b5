"""Synthetic training data for the PII tagger, for use when no annotated text is available.

Every value is generated from a template. The tagger only sees word shapes, so random letters work
as well as real names. Add your own rows to the table to train it on more kinds and formats.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.word_shapes import CUE_WORDS
from marketlake.operators.frames import literal_rows

# Template syntax: # is a digit, {word} and {Word} are random words, {A} is an uppercase letter,
# {hex} is a hex key, {octet} is a number below 256 and any other {name} is a word from
# CUE_WORDS[name]. The PII span is delimited by < and >.
FORMATS = {
    "person": [
        "{title}. <{Word} {Word}>",
        "{title}. <{Word}>",
        "{title} <{Word} {Word}>",
        "{title} <{Word}>",
        "{title}. <{Word} {A}. {Word}>",
        "{greeting} <{Word} {Word}>,",
        "{greeting}, <{Word} {Word}>",
        "{name}: <{Word} {Word}>",
        "{name} {verb} <{Word} {Word}>",
    ],
    "street_address": [
        "<## {Word} {street}>",
        "<### {Word} {street}>",
        "<#### {Word} {street}>",
        "<### {Word} {Word} {street}>",
        "<## {Word} {street}, {Word}, {A}{A} #####>",
    ],
    "call_number": [
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<+# (###) ###-####>",
        "<+# ### ### ####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<0# ## ## ## ##>",
        "{telephone}: <###-####>",
        "{telephone} <###-####>",
        "{telephone}: <##########>",
        "{telephone} <#### ######>",
    ],
    "account_number": [
        "<################>",
        "<###############>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<{A}{A}## #### #### #### #### ##>",
        "<{A}{A}####################>",
    ],
    "identity_number": [
        "<###-##-####>",
        "{identity}: <#########>",
        "{identity} <{A}########>",
    ],
    "birth_date": [
        "{birth} <####-##-##>",
        "{birth}: <##/##/####>",
        "{birth} {word} <##.##.####>",
    ],
    "mail_address": [
        "<{word}@{word}.{word}>",
        "<{word}.{word}@{word}.{word}>",
        "<{word}.##@{word}#.{word}.{word}>",
        "<{word}_{word}##@{word}-{word}.{word}>",
        "<{word} [at] {word} [dot] {word}>",
        "<{word}(at){word}.{word}>",
    ],
    "host_address": ["<{octet}.{octet}.{octet}.{octet}>"],
}
# Hard negatives: templates for text that resembles PII but is not.
NON_PII_FORMATS = (
    "#|##|###|####|#####|######|########|(####)|[##]|####-####|####-##-##|##/##/####|##.##.####|"
    "##:##:##|$###.##|#,###,###|##%|##-##|{Word} #.#|{word} #.|v#.##.#|{A}{A} {A}{A}-{A}{A} #.#|"
    "{Word} ###|## {Word}|{Word} {Word}|{Word} {Word} {Word} {Word}|#### {Word} {Word}|{hex}|"
    '{word} = "{hex}"|{word}.{word}.{word}|https://{word}.{word}/{word}/####|@{word}|({word})|'
    "{verb} {Word} {Word}|{verb}. {Word}|{verb} {word}|{name} {word}|{name} {verb}|{word} {street}|"
    "{telephone} {word}|{greeting} {word}|{title} {word}|{title},|{birth} {word}|{identity} {word}"
).split("|")

_FIELD = re.compile(r"#|\{(\w+)\}")


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_value(field: re.Match) -> str:
        match field[1]:
            case None:
                return rng.choice(string.digits)
            case "A":
                return rng.choice(string.ascii_uppercase)
            case "word" | "Word":
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
                return word.title() if field[1] == "Word" else word
            case "hex":
                return rng.randbytes(20).hex()
            case "octet":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
        cue = rng.choice(CUE_WORDS[field[1]].split())
        return rng.choice([cue, cue.title()])

    return _FIELD.sub(generate_value, template)


def _random_punctuation(rng: random.Random) -> str:
    noise = rng.choice("!#$%&*?;") * rng.randint(1, 3)
    return rng.choices(["", ",", ".", ":", " |", noise], [24, 3, 3, 1, 1, 2])[0]


def _random_words(rng: random.Random) -> list[str]:
    words = rng.choices(["word", "a", "Word", "WORD", "A"], [24, 2, 3, 2, 1], k=4)
    if rng.random() < 0.5:
        words[1] = _fill_template(rng.choice(NON_PII_FORMATS), rng)
    return [
        word + _random_punctuation(rng)
        for word in words[: rng.choice([0, 1, 3, 4, 4, 4])]
    ]


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice([*FORMATS, None, None, None])
    if kind is None and rng.random() < 0.2:
        # Without long non-PII runs of one shape, the CRF could learn to overextend spans.
        template = rng.choice(
            ["{Word}", "{A}", "{A}{A}", "####", rng.choice(NON_PII_FORMATS)]
        )
        return (
            " ".join([_fill_template(template, rng) + _random_punctuation(rng)] * 60)[
                :400
            ],
            [],
        )
    if kind is None:
        return " ".join(word for _ in range(4) for word in _random_words(rng)), []
    cue, value, suffix = re.split(
        "[<>]", _fill_template(rng.choice(FORMATS[kind]), rng)
    )
    prefix = " ".join([*_random_words(rng), cue])
    suffix = suffix or _random_punctuation(rng)
    trailing_words = _random_words(rng)
    if trailing_words and not suffix and value[-1].isalpha():
        trailing_words[0] = trailing_words[0].lower()
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return " ".join([prefix + value + suffix, *trailing_words]), [span]


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text`` and ``spans`` rows for ``train_personal_data_model``."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return literal_rows(spark, [_generate_example(rng) for _ in range(rows)], schema)
