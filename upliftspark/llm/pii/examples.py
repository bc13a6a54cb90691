"""Synthetic labelled texts for training a baseline PII detector.

Each text contains one random value with a few words of context. No real personal data is used.
Training on labelled texts from the target corpus will produce a better detector.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from upliftspark.functions.sql import array, literal, project, struct
from upliftspark.llm.expressions import let

# Characters to sample for each mask placeholder. All other mask characters are literals.
ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "~": string.ascii_lowercase,
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}


class ExampleTemplate(NamedTuple):
    """A PII label, value formats (``masks``) and prefixes that precede the value (``leads``)."""

    is_personal: bool
    masks: Sequence[str]
    leads: Sequence[str]


NEUTRAL_PREFIXES = (
    "",
    "it was ",
    "and then ",
    "see ",
    "of the ",
    "this is ",
    "\n",
    "| ",
    "so, ",
    "here: ",
)
COMMERCE_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "SKU ",
    "ref. ",
    "part #",
)
CHECKSUM_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "MD5 ",
    "revision ",
    "uuid: ",
    'hash="',
    "digest ",
)
PAYMENT_PREFIXES = ("card ", "Visa: ", "account number ", "acct #", "card no. ")
SECRET_PREFIXES = (
    'token = "',
    "api_key=",
    "password: ",
    "Bearer ",
    'SECRET = "',
    "access key ",
    "key: '",
)

CARD_MASKS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
LONG_NUMBER_MASKS = tuple("#" * digits for digits in (12, 13, 14, 15, 17, 18, 19))
PHONE_MASKS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
SHORT_NUMBER_MASKS = (
    "#" * 9,
    "1#########",
    "#" * 10,
    "#" * 11,
    "1## ### ###",
    "2#.###.###",
)
NATIONAL_ID_MASKS = ("###-##-####", "### ## ####")
IBAN_MASKS = ("DE## #### #### #### #### ##", "GB##!!!!" + "#" * 14, "FR##" + "#" * 23)
DEVICE_ADDRESS_MASKS = (
    ":".join(["%%%%"] * 8),
    "2001:%%%::%%%%:%%%",
    "fe80::%%%%:%%%%",
    ":".join(["^^"] * 6),
)
HEX_MASKS = (
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "^" * 32,
    "^" * 40,
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
)
RANDOM_TOKEN_MASKS = ("*" * 24, "*" * 32, "*" * 43 + "=")
API_KEY_MASKS = (
    "AKIA" + "!" * 16,
    "ghp_" + "*" * 36,
    "sk-" + "*" * 40,
    "xoxb-##########-" + "*" * 24,
)
IDENTIFIER_MASKS = (
    "~~~~~_~~~~~~_~~~~~_v#",
    "~~~/~~~~~/~~~~~~#/~~~~~~",
    "~~~~-~~~~~~-20##-~~~~~~~",
)
OBFUSCATED_EMAIL_MASKS = (
    "~~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~~~(at)~~~~.org",
    "~~~~ at ~~~~~~ dot net",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(True, CARD_MASKS, NEUTRAL_PREFIXES),
    ExampleTemplate(True, CARD_MASKS + LONG_NUMBER_MASKS, PAYMENT_PREFIXES),
    ExampleTemplate(
        False,
        CARD_MASKS + LONG_NUMBER_MASKS,
        (*COMMERCE_PREFIXES, "ISBN ", "timestamp=", "0.", "3."),
    ),
    ExampleTemplate(False, LONG_NUMBER_MASKS + SHORT_NUMBER_MASKS, NEUTRAL_PREFIXES),
    ExampleTemplate(True, PHONE_MASKS + NATIONAL_ID_MASKS, NEUTRAL_PREFIXES),
    ExampleTemplate(
        True,
        PHONE_MASKS + SHORT_NUMBER_MASKS,
        ("phone: ", "call me on ", "Tel. ", "mobile ", "fax "),
    ),
    ExampleTemplate(
        True, (*NATIONAL_ID_MASKS, "#" * 9), ("SSN ", "social security number: ")
    ),
    ExampleTemplate(
        False,
        PHONE_MASKS + SHORT_NUMBER_MASKS + NATIONAL_ID_MASKS + IBAN_MASKS,
        COMMERCE_PREFIXES,
    ),
    ExampleTemplate(True, IBAN_MASKS, (*NEUTRAL_PREFIXES, "IBAN ", "bank account: ")),
    ExampleTemplate(True, DEVICE_ADDRESS_MASKS, (*NEUTRAL_PREFIXES, "address ")),
    ExampleTemplate(False, ("##:##:##", "#:##:##", "##:##:##:##"), NEUTRAL_PREFIXES),
    ExampleTemplate(True, HEX_MASKS + RANDOM_TOKEN_MASKS, SECRET_PREFIXES),
    ExampleTemplate(True, API_KEY_MASKS, NEUTRAL_PREFIXES + SECRET_PREFIXES),
    ExampleTemplate(False, HEX_MASKS + RANDOM_TOKEN_MASKS, CHECKSUM_PREFIXES),
    ExampleTemplate(False, HEX_MASKS + IDENTIFIER_MASKS, NEUTRAL_PREFIXES),
    ExampleTemplate(
        False,
        (*IDENTIFIER_MASKS, *HEX_MASKS, "#" * 16),
        ("https://example.org/?v=", "www.example.com/a?id="),
    ),
    ExampleTemplate(False, IDENTIFIER_MASKS, ('name = "', "path: ", "file=")),
    ExampleTemplate(
        True, OBFUSCATED_EMAIL_MASKS, (*NEUTRAL_PREFIXES, "email ", "contact: ")
    ),
    ExampleTemplate(False, ("us at ~~~~~~~ dot com",), ("visit ",)),
)
OPENINGS = (
    "",
    "We wrote last week. ",
    "Thanks!\n",
    "For the record, ",
    "As agreed before, ",
)
ENDINGS = (
    "",
    ".",
    '"',
    " and so on.",
    ", as noted.",
    "\nNext line",
    " was given.",
    "!",
)
UNITS = (" bytes", " EUR", " people", ".25")


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and PII ``spans`` (``start`` and ``end`` offsets)."""

    def choice_sql(options: str, salt: str) -> str:
        element = f"options[INT(pmod(xxhash64(id, {salt}), size(options)))]"
        return let(element, options=options)

    def string_array_sql(values: Sequence[str]) -> str:
        return array(map(literal, values))

    templates = array(
        struct(
            is_personal=str(is_personal),
            masks=string_array_sql(masks),
            leads=string_array_sql(prefixes),
        )
        for is_personal, masks, prefixes in EXAMPLE_TEMPLATES
    )
    cases = " ".join(
        f"WHEN {literal(placeholder)} THEN {choice_sql(string_array_sql(alphabet), 'at')}"
        for placeholder, alphabet in ALPHABETS.items()
    )
    mask = choice_sql("family.masks", "'mask'")
    endings = f"IF(family.is_personal, {string_array_sql(ENDINGS)}, {string_array_sql(ENDINGS * 3 + UNITS)})"
    parts = project(
        project(
            spark.range(count, numPartitions=1),
            "id",
            family=choice_sql(templates, "'family'"),
        ),
        "family.is_personal",
        before=f"{choice_sql(string_array_sql(OPENINGS), "'opening'")} || {choice_sql('family.leads', "'lead'")}",
        value=f"array_join(transform(split({mask}, ''), (c, at) -> CASE c {cases} ELSE c END), '')",
        after=choice_sql(endings, "'ending'"),
    )
    span = struct(start="length(before)", end="length(before) + length(value)")
    return project(
        parts,
        text="before || value || after",
        spans=f"slice(array({span}), 1, INT(is_personal))",
    )
