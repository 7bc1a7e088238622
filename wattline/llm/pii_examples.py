"""Generate labelled training examples for the PII detector from an unannotated corpus.

Synthetic PII and hard negatives (similar-looking non-PII values) are injected between words
sampled from the corpus. All values are randomly generated, not taken from real people.
"""

import re
import string
from random import Random
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, split, struct, xxhash64

from wattline.llm.expressions import valid_text
from wattline.llm.pii_candidates import (
    COMMON_TLDS,
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    luhn_checksum,
)
from wattline.llm.sampling import bounded_sample
from wattline.llm.texts import annotate

_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>,"
    " is_held_out boolean"
)
_PEM_TEMPLATE = (
    "<-----BEGIN {0}----->\n" + ("B" * 64 + "\n") * 2 + "<-----END {0}----->"
)

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H a hex digit,
# W a word, T a top-level domain, C a capitalized word, U an uppercase letter or digit, X any letter
# or digit, B a base64 character and P a symbol. A trailing L is the Luhn check digit.
# Text between < and > is literal.
_VALUE_TEMPLATES = {
    "email": (
        *(
            "W [at] W [dot] T",
            "W.W[at]W.T",
            "W(at)W(dot)T",
            "W## (at) W.W.T",
            "W{at}W{dot}T",
        ),
        *(
            "W at W dot T",
            "W.W at W dot W dot T",
            "W @ W.T",
            "W.W@W[.]T",
            "W_W@W dot T",
        ),
        *("WéW.##@W#.W.T", "Wñ.W@W.T", "W@WüW.T", "ßW@W.W.T"),
        *("W dot W at W dot T", "W [dot] W [at] W [dot] T"),
    ),
    "ip": (
        *(
            "O[.]O[.]O[.]O",
            "O.O.O[.]O",
            "2HHH:HHH:HHHH::HHHH",
            "fe80::HHHH:HHHH:HHH:HHHH",
        ),
        *(
            "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
            "2HHH:HHH:H:HH::H",
            "2HHH:HHH::HH:HHHH",
        ),
    ),
    "card": (
        *(
            "4###.####.####.###L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "37## ###### ####L",
        ),
        *("4##############L", "5### - #### - #### - ###L", "4###/####/####/###L"),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "(N##)N##-####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N# #######",
            "0N##/######",
            "(0N#) #### ####",
        ),
        *("0N# #### ####", "0N### ######", "00N# N# #######", "+N#/N##/#######"),
    ),
    "secret": (
        *(
            "<AKIA>" + "U" * 16,
            "<AIza>" + "X" * 35,
            "ghp_" + "X" * 36,
            "hf_" + "X" * 34,
        ),
        *("sk-" + "X" * 48, "sk_live_" + "X" * 24, "xoxb-###########-" + "X" * 24),
        "eyJ" + "X" * 33 + ".eyJ" + "X" * 60 + "." + "X" * 43,
        *(_PEM_TEMPLATE.format("PRIVATE KEY"), _PEM_TEMPLATE.format("RSA PRIVATE KEY")),
    ),
    None: (
        *(
            "20##-0N-1#",
            "1#.0N.20##",
            "0N/2#/19##",
            "20##-0N-2# 1#:3#:0#",
            "19##-20##",
            "1#:2#:3#",
        ),
        *(
            "978-#-###-#####-#",
            "978##########",
            "#.#.####.###",
            "#.##.#.###.#",
            "N.###.###,##",
        ),
        *(
            "N ### ###",
            "N# ### ### ###",
            "N##.####",
            "-N#.######",
            "0.#########",
            "#####-####",
        ),
        *(
            "N## ### ## #### # ### ## ####",
            "19## 19## 20## 20##",
            "# # ## ## ## ## # ##",
        ),
        *(
            "HH:HH:HH:HH:HH:HH",
            "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
            "H" * 40,
            "W#########W",
        ),
        *(
            "W@#.##.#",
            "W at W.W",
            "W at W.T",
            "W @ N#.##",
            "W at N.##",
            "W::W",
            "W/#########/W",
        ),
        *(
            "H::H",
            "HHH::W",
            "WCCC",
            "CCC##",
            "W/W/C/W#",
            "W-W-W-W-20##",
            "W_W_W_##",
            "C-C-C",
        ),
        *(_PEM_TEMPLATE.format("PUBLIC KEY"), _PEM_TEMPLATE.format("CERTIFICATE")),
    ),
}
# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": (
        "N###############",
        "N### #### #### ####",
        "1###############",
        "N" + " #" * 15,
    ),
    "phone": (
        *("N#########", "N##-####", "N## ### ###", "0N########", "N## ## ## ##"),
        *("### ### ####", "N" + " #" * 9),
    ),
    "secret": (
        *(
            "H" * 32,
            "H" * 40,
            "H" * 64,
            "X" * 20,
            "X" * 32,
            "U" * 24,
            "B" * 40,
            "B" * 42 + "==",
        ),
        *("X" * 10, "XXXPXXXXXPXX", "CW##P", "WW####", "CPC#"),
    ),
}
# Dummy values that follow a credential keyword but are not secrets.
_DUMMY_SECRET_TEMPLATES = (
    "WW",
    "CW",
    "*" * 8,
    "x" * 12,
    "${W_W}",
    "{{W}}",
    "W.W.W",
    "<YOUR_KEY_HERE>",
)
# Templates and context keywords used only in held-out examples. Thresholds are calibrated on these
# to account for the trees' lower accuracy on formats not seen in training.
_UNSEEN_TEMPLATES = {
    "email": ("W-W (<AT>) W [.] T", "W#.W {at} W.W (dot) T", "W.W##[<AT>]W-W{dot}T"),
    "ip": ("O[.]O.O.O", "2HHH:H:H:H:H:H:H:H", "2HHH::HH", "O.O[.]O[.]O"),
    "card": ("6### #### #### #### ##L", "30##-######-###L", "5###-########-###L"),
    "phone": (
        *("0N#-###-####", "(0N##) ## ## ##", "0N## ### ## ##"),
        *("(N##) N##.####", "0N-####-####"),
    ),
    "secret": ("<glpat->" + "X" * 20, "<npm_>" + "X" * 36, "<ASIA>" + "U" * 16),
    None: (
        *(
            "N#.###.###.###.###",
            "20##.1#.0N.##",
            "1#-2#-3#-4#-5#-6#",
            "N###/20##",
            "v#.##.####.#",
        ),
        *(
            "N#.## N#.## N#.##",
            "W @ W.W",
            "H:H:H",
            "W-#######-W",
            "CCC#C",
            "W_20######_W_v#",
        ),
    ),
}
_UNSEEN_CUES = ("see", "use", "under", "value", "entry", "siehe", "voir", "véase")
_NAME_PREFIXES = ("", "", "api_", "access_", "db_", "client ")
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{}: {}",
    "{} = {}",
    '{}="{}"',
    "{} = '{}'",
    '"{}": "{}"',
)
_CUE_TEMPLATES = ("{} {}", "{}: {}", "{} is {}", "{} no. {}")
_SUFFIXES = ("", "", "", ".", ",", ")", "\n")
_PLACEHOLDER = re.compile("<([^>]*)>|[#NOHWTCUXBP]")
_HOLDOUT_FRACTION = 0.25


def generate_synthetic_examples(
    documents: DataFrame,
    max_documents: int = 400,
    n_injections: int = 10_000,
    max_words: int = 2_000,
) -> DataFrame:
    """Generate examples (`text`, `spans`, `is_held_out`) with about `n_injections` injected values.

    Each sampled document contributes at most `max_words` distinct words of up to 20 letters, which
    bounds the sample's size in bytes regardless of text length. Null and empty texts fall back to
    random words. In held-out examples, about half the values use templates absent from the training
    examples. Empty input returns an empty DataFrame.
    """
    words = F.filter(
        split(valid_text(), r"\s+"), lambda word: word.rlike(r"^\p{L}{1,20}\z")
    )
    words_df = documents.select(
        "doc_id",
        F.slice(array_distinct(words), 1, max_words).alias("words"),
        xxhash64("doc_id", "text").alias("seed"),
    )
    sample_df = bounded_sample(words_df, col("doc_id"), max_documents)
    injections_per_doc = (
        n_injections // max(min(documents.count(), max_documents), 1) + 1
    )
    input_col = struct("words", "seed")
    examples_df = annotate(
        sample_df,
        lambda row: _generate_example(row, injections_per_doc),
        _EXAMPLE_SCHEMA,
        input_col,
    )
    return examples_df.select("text", "spans", "is_held_out")


def _generate_example(
    row: dict[str, Any], n_injections: int
) -> tuple[str, list[tuple[str, int, int]], bool]:
    rng = Random(row["seed"])
    words = row["words"] or [_fill_template("W", rng) for _ in range(20)]
    text = ""
    spans = []
    is_held_out = rng.random() < _HOLDOUT_FRACTION
    for _ in range(n_injections):
        is_unseen = is_held_out and rng.random() < 0.5
        kind, keyword, template = (
            _sample_unseen_injection(rng) if is_unseen else _sample_injection(rng)
        )
        prefix, suffix = _sample_context(keyword, rng) if keyword else ("", "")
        text += " ".join(rng.choices(words, k=rng.randint(3, 9))) + " " + prefix
        value = _fill_template(template, rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        expiry = (
            _fill_template(" 0N/2#", rng)
            if kind == "card" and rng.random() < 0.4
            else ""
        )
        text += value + suffix + expiry + rng.choice(_SUFFIXES) + " "
    return text, spans, is_held_out


def _sample_injection(rng: Random) -> tuple[str | None, str | None, str]:
    """Sample a PII kind (None for a hard negative), an optional context keyword and a template."""
    if rng.random() < 0.03:
        return (
            None,
            rng.choice(CONTEXT_KEYWORDS["secret"]),
            rng.choice(_DUMMY_SECRET_TEMPLATES),
        )
    if rng.random() < 0.3:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        if rng.random() < 0.4:
            return kind, rng.choice(CONTEXT_KEYWORDS[kind]), template
        kind = None
    else:
        kind = rng.choice([*CONTEXT_KEYWORDS, None, None, None, None])
        template = rng.choice(_VALUE_TEMPLATES[kind])
    has_keyword = rng.random() < 0.5
    return (
        kind,
        (
            rng.choice(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS))
            if has_keyword
            else None
        ),
        template,
    )


def _sample_unseen_injection(rng: Random) -> tuple[str | None, str, str]:
    kind = rng.choice([*_UNSEEN_TEMPLATES, None, None, None])
    return kind, rng.choice(_UNSEEN_CUES), rng.choice(_UNSEEN_TEMPLATES[kind])


def _sample_context(keyword: str, rng: Random) -> tuple[str, str]:
    """Sample the text before and after a value. Credentials mostly use code-style assignments."""
    if keyword in CONTEXT_KEYWORDS["secret"]:
        keyword = rng.choice(_NAME_PREFIXES) + keyword
        template = rng.choice(("{} {}", *_ASSIGNMENT_TEMPLATES))
    else:
        template = rng.choice(_CUE_TEMPLATES)
    prefix, _, suffix = template.rpartition("{}")
    return prefix.format(rng.choice((keyword, keyword.title()))), suffix


def _fill_template(template: str, rng: Random) -> str:
    alphanumeric = string.ascii_letters + string.digits
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice("23456789"),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "T": lambda: rng.choice(COMMON_TLDS),
        "C": lambda: generators["W"]().title(),
        "U": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "X": lambda: rng.choice(alphanumeric),
        "B": lambda: rng.choice(alphanumeric + "+/"),
        "P": lambda: rng.choice("!#$%&*?"),
    }
    value = _PLACEHOLDER.sub(lambda match: match[1] or generators[match[0]](), template)
    if template.endswith("L"):
        return value[:-1] + str(
            -luhn_checksum("".join(filter(str.isdigit, value)) + "0") % 10
        )
    return value
