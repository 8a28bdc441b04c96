"""Generate synthetic texts with labelled PII to train a detector without an annotated corpus.

All names and numbers are random. Hard negatives appear next to PII values, often separated by only
a space, so the detector also learns span boundaries.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trialstar.llm.pii_candidates import CONTEXT_KEYWORDS, KINDS, Span, passes_luhn
from trialstar.operators.checkpoints import checkpoint

N_TEXTS = 3000

# Template placeholders: # = digit, N = digit 2-9, B = integer 0-255, H = hex digit, W = word.
_PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W@W.co.uk",
            "W##@W-W.org",
            "W.##@W#.W.net",
            "W+W@W.io",
            "Wé.W@W.fr",
        ),
        *("W@WüW.de", "W [at] W [dot] com", "W(at)W.org", "W at W dot com", "W @ W.es"),
    ),
    "ip": (
        *["B.B.B.B"] * 2,
        *("2HHH:HHH:HHHH:H:HHHH:HH:HHHH:HHHH", "2HHH:HHH::HHHH:H", "fe80::HHHH"),
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "6011############",
            "37#############",
        ),
        *("4### #### #### ####", "5###-####-####-####", "2### #### #### ####"),
        *("34## ###### #####", "6### #### #### #### ###", "4###.####.####.####"),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ),
        *(
            "+1 N## N## ####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
            "+N# ### ### ###",
        ),
        *(
            "+N##########",
            "+N# (0)## #######",
            "0N ## ## ## ##",
            "0N## ######",
            "0N#/#######",
        ),
    ),
}
# These formats are labelled as phone numbers only when preceded by a phone keyword.
_AMBIGUOUS_TEMPLATES = ("N#########", "N##-####", "N## ### ###")
_NON_PII_TEMPLATES = (
    *_AMBIGUOUS_TEMPLATES,
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/2#/20##",
        "19##-20##",
        "1#:3#:4#",
        "20##-1#-2# 1#:0#",
    ),
    *(
        "N ### ###",
        "N.###.###",
        "N#.###.9##.###",
        "#.#######",
        "##.######",
        "N#### N####",
    ),
    *("## ## ## ## ##", "# # # # # # # #", "19## 19## 20## 20##", "N### ### ## #####"),
    *("##.#.N####.####", "#.#.#", "978-#-###-#####-#", "978##########", "#####-####"),
    *("(19##) ##-###", "#######", "########", "1#########", "1############"),
    *("################", "#### #### #### ####"),
    *(
        "HHHH########aHHHHHHHHHHH",
        "#########fHHHHHHHHH",
        "HHHHHHc##########",
        "W_##########",
    ),
    *("HHHHHHHH-####-4###-####-HHHHHHHHHHHH", "HH:HH:HH:HH:HH:HH", "10.####/#######"),
    *("W.com/W/########", "W@#.##.#", "W@Nx.png", "W at W.com", "W at W.W"),
    *("+##.#####", "#. ##. ###. #"),
)
_SEPARATOR_TEMPLATES = (" ", " W ", " W, ", ". W ", ", ", "\n", '" W "', ") W (")


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = N_TEXTS
) -> DataFrame:
    """Generate a deterministic DataFrame of ``text`` and its labelled ``spans``."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        example_type = pa.struct(
            [("text", pa.string()), ("spans", pa.list_(span_type))]
        )
        return pa.array(
            [made_up_example(seed) for seed in seeds.to_pylist()], example_type
        )

    example_udf = arrow_udf(
        generate_batch,
        "text string, spans array<struct<kind string, start int, end int>>",
    )
    # Checkpoint to avoid chaining with the downstream UDF, which would keep a second Python worker
    # alive per core.
    return checkpoint(
        spark.range(n_texts).select(example_udf("id").alias("made")).select("made.*")
    )


def made_up_example(seed: int) -> tuple[str, list[Span]]:
    """Generate a text with a few values, about half of them PII, and return it with its spans."""
    rng = Random(seed)
    text, spans = "", []
    for _ in range(rng.randint(2, 5)):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else "harmless"
        templates = _PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
        if rng.random() < 0.25:
            text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
                (" ", ": ", " is ", " no. ", "=")
            )
            templates += _AMBIGUOUS_TEMPLATES if kind == "phone" else ()
        template = rng.choice(templates)
        value = _fill_template(template, rng)
        while (kind == "card") != _is_card_number(value) and kind in (
            "card",
            "harmless",
        ):
            value = _fill_template(template, rng)
        if kind != "harmless":
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + _fill_template(rng.choice(_SEPARATOR_TEMPLATES), rng)
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _is_card_number(value: str) -> bool:
    digits = re.sub(r"[ .-]", "", value)
    return digits.isdigit() and len(digits) >= 15 and passes_luhn(digits)
