"""The masking patterns, in Java regex syntax with Unicode-aware classes.

Each pattern is the detector it is named after; ``shroud.operators.redaction``
applies them in a fixed order.  ``B`` marks a start that must not follow a word
character, ``E`` an end that must not precede one, ``BOUNDARY`` a full word
boundary (needed where the value may end in '-').
"""

from __future__ import annotations

from shroud.functions.regex import (
    BOUNDARY,
    DIGIT as D,
    NOT_AFTER_WORD as B,
    NOT_BEFORE_WORD as E,
    SPACE_CHARS as S,
)

_KEY_END = "-----END[ A-Z0-9]*PRIVATE KEY-----"

# PEM private-key block, BEGIN line to the nearest END line, across line breaks.
PRIVATE_KEY = f"(?s)-----BEGIN[ A-Z0-9]*PRIVATE KEY-----.*?{_KEY_END}"
# All text up to the last END line: behind it no BEGIN line can start a block, and
# looking for its end would read the rest of the text each time.
UP_TO_KEY_END = f"(?s)^.*{_KEY_END}"

# Keywords that introduce a keyword=value secret (English and Spanish), in match order.
SECRET_KEYWORDS = (
    "password|passwd|pwd|contraseña|contrasena|clave|secret|api[_-]?key|access[_-]?token|token"
)
KEY_VALUE_SECRET = (
    f"(?iu){B}(?:{SECRET_KEYWORDS}){E}[{S}]*[=:][{S}]*[\"']?[^{S}\"']+"
)

# JSON web token: eyJ and three dot-separated base64url runs.  Only the first eyJ of
# a run is tried (a later one fails if it does), so what the run holds before it is
# captured, to be kept.
JWT = (
    f"(?<![A-Za-z0-9_-])(?>([A-Za-z0-9_-]*?){B}eyJ)"
    f"[A-Za-z0-9_-]{{10,}}+\\.[A-Za-z0-9_-]{{10,}}+\\.[A-Za-z0-9_-]{{10,}}{BOUNDARY}"
)

# Vendor-prefixed API keys and access tokens, tried in this order.
API_TOKEN_SHAPES = (
    "sk-ant-[A-Za-z0-9_-]{20,}",
    "sk-proj-[A-Za-z0-9_-]{20,}",
    "sk-[A-Za-z0-9]{16,}",
    "gh[opsu]_[A-Za-z0-9]{20,}",
    "github_pat_[A-Za-z0-9_]{20,}",
    "AKIA[0-9A-Z]{16}",
    "AIza[0-9A-Za-z_-]{35,}",
    "(?:sk|rk|pk)_(?:live|test)_[0-9A-Za-z]{16,}",
    "xox[baprs]-[A-Za-z0-9-]{10,}",
)
API_TOKEN = f"{B}(?:{'|'.join(API_TOKEN_SHAPES)}){BOUNDARY}"

# E-mail address (ASCII only, no boundaries).  A match can only start where the
# local part starts or where the previous match ended (\G): any later start in
# the same run would have matched earlier, so this only skips hopeless scans.
EMAIL = r"(?:(?<![A-Za-z0-9._%+\-])|\G)[A-Za-z0-9._%+\-]++@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"

# IBAN shape: two capitals, two digits, 11-30 capitals or digits; no checksum.
IBAN = f"{B}[A-Z]{{2}}{D}{{2}}[A-Z0-9]{{11,30}}{E}"

# Prefix-less secret: a maximal ASCII alphanumeric run of 24+ holding a letter and a digit.
GENERIC_SECRET = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]*[A-Za-z])(?=[A-Za-z0-9]*[0-9])"
    r"[A-Za-z0-9]{24,}(?![A-Za-z0-9])"
)

# Card-shaped run: 13-19 digits, at most one space or hyphen between digits.
CARD_CANDIDATE = f"{B}{D}(?:[ -]?{D}){{12,18}}{E}"

# Argentine CUIT: 2, 8 and 1 digits joined by hyphens.
CUIT = f"{B}{D}{{2}}-{D}{{8}}-{D}{E}"

# Argentine DNI after the word DNI: dotted 1-2.3.3 digits or 7-8 plain digits.
DNI = f"(?iu){B}DNI[{S}:]+(?:{D}{{1,2}}\\.{D}{{3}}\\.{D}{{3}}|{D}{{7,8}}){E}"

# US SSN, dashed and bare.
SSN = f"{B}{D}{{3}}-{D}{{2}}-{D}{{4}}{E}"
SSN_BARE = f"{B}{D}{{9}}{E}"

# IPv4 address with octets 0-255.
_OCTET = f"(?:25[0-5]|2[0-4]{D}|1?{D}?{D})"
IPV4 = f"{B}(?:{_OCTET}\\.){{3}}{_OCTET}{E}"

# Phone-like run: optional '+', a digit, 5-13 digits, spaces, dots or hyphens, a digit.
PHONE = f"{B}\\+?{D}[{D} .\\-]{{5,13}}{D}{E}"
