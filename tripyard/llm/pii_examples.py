"""Synthetic labelled sentences for training the default PII model.

Real PII cannot ship with a library, so every value is randomly generated. Each sentence contains
either a PII value or a hard negative (a non-PII look-alike), with or without context keywords.
"""

import random
import re
import string
from collections.abc import Iterator

from tripyard.llm.pii_candidates import Span, iban_remainder, luhn_remainder

# Template placeholders: {d4} is four digits, and likewise for the other alphabets. {o} is an octet
# (0-255), {y} a year, {m} a month or day, {w} a word and {W} a name. A trailing ? is a Luhn check
# digit.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "L": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
_DATE_TEMPLATES = [
    "{m}/{m}/{y}",
    "{m}.{m}.{y}",
    "{y}-{m}-{m}",
    "{m} March {y}",
    "July {m}, {y}",
]
_NO_PREFIX = [""]

# Each group is (PII kind or None for a hard negative, context prefixes, value templates).
_TEMPLATE_GROUPS = [
    (
        "email",
        ["", "", "email: ", "write to ", "contact "],
        ["{w}@{w}.com", "{w}.{d2}@{w}{d1}.{w}.org"],
    ),
    (
        "email",
        ["", "mail "],
        ["é{w}ü.{d2}@{w}{d1}.{w}.com", "{W}.{W}@ö{w}.de", "{L5}.{d2}@{U5}.{L3}"],
    ),
    (
        "email",
        ["", "reach me: "],
        ["{w} [at] {w} [dot] com", "{w}(at){w}.net", "{w} at {w} dot org"],
    ),
    (
        None,
        ["", "install "],
        ["{w}@{d1}.{d2}.{d1}", "{w}-{w}@{d2}.{d1}", "{w} at {d2}.{d2}"],
    ),
    ("ip", ["", "", "IP ", "login from ", "client "], ["{o}.{o}.{o}.{o}"]),
    (
        "ip",
        ["", "host "],
        ["2001:{h3}::{h4}", "fe80::{h4}:{h3}:{h4}", ":".join(["{h4}"] * 8)],
    ),
    (None, ["version ", "release v", "build ", "section "], ["{d1}.{d1}.{d2}.{d1}"]),
    (
        None,
        _NO_PREFIX,
        ["{m}:{m}:{m}", "{d1}.9{d2}.{d3}.{d3}", "1.3.6.1.{d1}.{d1}.{d2}"],
    ),
    (
        "card",
        ["", "", "card ", "paid by Visa "],
        ["{d15}?", "{d4} {d4} {d4} {d3}?", "{d4}.{d4}.{d4}.{d3}?"],
    ),
    (
        "card",
        ["card number: ", "Amex ", "credit card "],
        ["{d4}-{d4}-{d4}-{d4}", "{d4} {d6} {d5}", "{d16}"],
    ),
    (
        None,
        ["", "order #", "tracking ", "serial ", "timestamp "],
        ["{d9}", "{d10}", "{d12}", "{d20}"],
    ),
    (
        None,
        ["order ", "invoice ", "ticket ", "serial "],
        ["{d13}", "{d16}", "{d3}-{d7}-{d7}", "{d7}"],
    ),
    (None, _NO_PREFIX, ["{d13}", "{d14}", "{d16}", "{d18}"]),
    (None, ["", "ISBN "], ["978-{d1}-{d4}-{d4}-{d1}"]),
    (
        "phone",
        ["", "", "call ", "tel. "],
        ["({d3}) {d3}-{d4}", "{d3}-{d3}-{d4}", "{d3}.{d3}.{d4}"],
    ),
    ("phone", ["", "fax "], ["+1 ({d3}) {d3}-{d4}", "+{d2} {d2} {d4} {d4}", "+{d11}"]),
    (
        "phone",
        ["phone: ", "mobile ", "call me on ", "Tel "],
        ["{d10}", "0{d3}/{d7}", "{d3}-{d4}"],
    ),
    ("phone", ["", "tél ", "phone "], ["0{d1} {d2} {d2} {d2} {d2}", "0{d2} {d4} {d4}"]),
    (
        None,
        ["", "total ", "price $", "population "],
        ["{d6}.{d2}", "{d1} {d3} {d3}", "{d2}.{d7}"],
    ),
    (
        None,
        ["", "pages "],
        ["{y}-{y}", "{d3}-{d3}", "{y} {y} {y}", "{d1} {d2} {d1} {d2} {d2}"],
    ),
    (
        None,
        _NO_PREFIX,
        ["{d8} bytes", "{d9} views", "{d7} km", "{d2} ({y})", "{d7}", "{d8}"],
    ),
    ("national_id", ["", "SSN ", "SSN: "], ["{d3}-{d2}-{d4}"]),
    (
        "national_id",
        ["social security no. ", "passport ", "tax ID "],
        ["{d9}", "{d3} {d2} {d4}"],
    ),
    (
        None,
        ["part ", "SKU ", "model "],
        ["{d3}-{d2}-{d4}", "{d3}-{d3}-{d4}", "{d3}-{d4}"],
    ),
    (
        "iban",
        ["", "IBAN ", "account "],
        ["DE00{d18}", "GB00 {L4} {d4} {d4} {d4} {d2}", "NL00{L4}{d10}"],
    ),
    (
        None,
        ["", "tracking ", "part "],
        ["{L2}{d10}", "{L2}{d2} {d4} {d4}", "{L2}{d2}{U8}"],
    ),
    (
        "secret",
        ["", "", "key "],
        ["AKIA{U16}", "AKIA{L16}", "ghp_{a36}", "AIza{a35}", "sk_live_{a24}"],
    ),
    (
        "secret",
        ['token = "', "API_KEY=", "Bearer ", "secret: '", 'TOKEN => "'],
        ["{h40}", "{H40}", "{h32}", "{a32}"],
    ),
    ("secret", ["password: ", "pwd=", 'passwd = "'], ["{a10}", "{W}{d4}!", "{w}{d2}"]),
    (
        None,
        ["password: ", "token = ", "secret: "],
        ["None", "required", "********", "self.{w}", "${L6}"],
    ),
    (
        None,
        ["", "commit ", "sha256 ", "checksum: "],
        ["{h40}", "{h64}", "{h8}-{h4}-{h4}-{h4}-{h12}"],
    ),
    (
        None,
        ["", "file ", "see /"],
        ["{w}/{y}/{m}/{w}-{w}", "{w}_{w}_{w}_v{d1}", "{W}{W}{W}{d2}"],
    ),
    (
        "birth_date",
        ["born ", "born on ", "date of birth: ", "DOB ", "geboren am "],
        _DATE_TEMPLATES,
    ),
    (None, ["", "", "on ", "published ", "updated "], _DATE_TEMPLATES),
    (
        "address",
        ["", "lives at ", "ship to "],
        ["{d3} {W} Street", "{d2} {W} {W} Road", "{d4} {W} Ave"],
    ),
]


def generate_synthetic_examples(
    count: int = 6000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        kind, prefixes, templates = rng.choice(_TEMPLATE_GROUPS)
        value = _with_checksum(kind, _fill_template(rng.choice(templates), rng))
        prefix = _fill_template("{w} " * rng.randrange(8), rng) + rng.choice(prefixes)
        is_quoted = prefix.endswith(('"', "'"))
        suffix = prefix[-1] if is_quoted else rng.choice(["", "", ".", ",", "!"])
        text = prefix + value + suffix + _fill_template(" {w}" * rng.randrange(6), rng)
        yield text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1]:
            case "o":
                return str(rng.randrange(256))
            case "y":
                return str(rng.randrange(1930, 2030))
            case "m":
                return f"{rng.randint(1, 12):02}"
            case "w" | "W":
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
                return word if placeholder[1] == "w" else word.title()
        return "".join(rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2])))

    return re.sub(r"\{(\w)(\d*)\}", fill_placeholder, template)


def _with_checksum(kind: str | None, value: str) -> str:
    if value.endswith("?"):
        return f"{value[:-1]}{-luhn_remainder(re.sub('[^0-9]', '', value[:-1]) + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
