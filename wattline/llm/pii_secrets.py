"""Find candidate secrets and extract features that separate them from hashes, paths and long names.

All patterns run in linear time, and there is no limit on candidate length.
"""

import re
from collections.abc import Iterator

# Context keywords that indicate a credential, in English, German, French and Spanish.
SECRET_CUES = (
    *("key", "apikey", "token", "secret", "bearer", "password", "passwd", "pwd"),
    *("passwort", "kennwort", "mot de passe", "contraseña", "clave"),
)
# Prefixes of JSON Web Tokens and of access tokens for widely used services.
ISSUER_PREFIXES = (
    *(
        "AIza",
        "AKIA",
        "ASIA",
        "eyJ",
        "gho_",
        "ghp_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "hf_",
    ),
    *("npm_", "pypi-", "sk-", "sk_live_", "sk_test_", "xoxb-", "xoxp-"),
)

_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{12,}+)*+={0,2}"
)
_ASSIGNED_VALUE = re.compile(r"""[:=](?= ?["']?([^\s"',;:=]{6,}+=*+))""")
_SECRET_NAME = re.compile(rf"""(?:{"|".join(SECRET_CUES)})["']? ?\Z""", re.IGNORECASE)
_PEM_BLOCK = re.compile(r"-----BEGIN [A-Z ]++-----[\w\s+/=]++-----END [A-Z ]++-----")
_CHAR_CLASS_RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_HEXADECIMAL = re.compile(r"[0-9a-fA-F-]+")
_CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit)
_MAX_SECRET_NAME_LENGTH = max(map(len, SECRET_CUES)) + 2


def find_secret_ranges(text: str) -> list[tuple[int, int]]:
    """Return the `(start, end)` offsets of each candidate secret. Ranges may overlap.

    Candidates are tokens of at least 16 characters that mix cases, or letters and digits; values of
    at least 6 characters assigned to a name such as `password`; and PEM blocks.
    """
    return sorted(set(_iter_candidate_ranges(text)))


def _iter_candidate_ranges(text: str) -> Iterator[tuple[int, int]]:
    for token in _TOKEN.finditer(text):
        if (
            sum(
                any(map(predicate, token[0][1:]))
                for predicate in _CHAR_CLASS_PREDICATES
            )
            > 1
        ):
            yield token.span()
    if ":" in text or "=" in text:
        for value in _ASSIGNED_VALUE.finditer(text):
            if _SECRET_NAME.search(
                text, max(value.start() - _MAX_SECRET_NAME_LENGTH, 0), value.start()
            ):
                if length := len(value[1].rstrip(".)")):
                    yield value.start(1), value.start(1) + length
    yield from (block.span() for block in _PEM_BLOCK.finditer(text))


def randomness_features(value: str) -> list[int]:
    """Return features measuring how random a value looks. Ratios to length are scaled to 0-20."""
    runs = _CHAR_CLASS_RUN.findall(value)
    counts = (
        len(runs),
        sum(map(str.isupper, value)),
        sum(map(str.isdigit, value)),
        sum(len(run) for run in runs if len(run) > 3 and run.islower()),
    )
    return [
        *(20 * count // max(len(value), 1) for count in counts),
        len(set(value)),
        bool(_HEXADECIMAL.fullmatch(value)),
        value.startswith(ISSUER_PREFIXES) or "PRIVATE KEY" in value,
    ]
