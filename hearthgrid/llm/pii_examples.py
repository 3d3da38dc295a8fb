"""Synthetic annotated sentences for training the span model when a corpus has no annotations.

None of the values are real PII. Each placeholder in a format mask is replaced with a random character, and ~ with the
card number's Luhn check digit.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    instr,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hearthgrid.llm.arrays import let
from hearthgrid.llm.pii_candidates import passes_luhn

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
PLACEHOLDERS = {
    "#": DIGITS,
    "?": LETTERS,
    "^": LETTERS.upper(),
    "%": DIGITS + "abcdef",
    "&": LETTERS.upper() + "234567",
    "*": DIGITS + LETTERS + LETTERS.upper(),
}

NEUTRAL_CONTEXTS = (
    "and then {} was added",
    "{}",
    "we saw {}, among others",
    "it ends with {}.",
)
PHONE_CONTEXTS = (
    "call me on {}",
    "Tel: {}",
    "phone {} after six",
    "mobile: {}",
    "Telefon {}",
    "text {} for details",
)
SECRET_CONTEXTS = (
    "password={}",
    'token = "{}"',
    "api_key: {}",
    "the secret is {} for now",
    "Authorization: Bearer {}",
)
COMMERCE_CONTEXTS = (
    "order {} has shipped",
    "invoice no. {}",
    "serial: {}",
    "tracking {}",
    "see ticket {}",
    "sku={}",
)
AMOUNT_CONTEXTS = (
    "about {} people",
    "{} bytes were read",
    "it cost {} USD",
    "after {} ms",
)
CODE_CONTEXTS = ("commit {} fixes it", "sha256: {}", "checksum={}", "build {}")
SETTING_CONTEXTS = (
    "mode={}",
    'name = "{}"',
    "Note: {} follows",
    "class: {}",
    "width={}",
)
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0###/#######",
    "+## ### ### ####",
)
NUMBER_FORMATS = (
    "##########",
    "########",
    "### ### ###",
    "####-####-####",
    "1#########",
)
CARD_FORMATS = (
    "4##############~",
    "5### #### #### ###~",
    "4###-####-####-###~",
    "4###.####.####.###~",
    "37## ###### ####~",
)
LONG_NUMBER_FORMATS = (
    "#" * 16,
    "4" + "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "#" * 20,
)
DIGEST_FORMATS = ("%" * 18, "%" * 32, "%" * 40, "%" * 64)
WORD_FORMATS = ("??????", "^????????", "?????_????", "????????????")
PROSE_CONTEXTS = (
    "The key: {} comes first",
    "her secret: {} and luck",
    "one token: {} of thanks",
    "key point: {} is all",
)
IDENTIFIER_FORMATS = (
    "^?_^???_^???????_^???#",
    "???_????_??????_????#",
    "???^????^?????^???#",
    "^^^_^^^^^^_^^^^^_#",
)

# Each template is (whether the values are PII, format masks, context sentences).
TEMPLATES = (
    (
        True,
        (
            "????? [at] ????? [dot] com",
            "???.????(at)?????.org",
            "???? at ????? dot net",
            "??## @ ????.com",
        ),
        NEUTRAL_CONTEXTS,
    ),
    (
        False,
        ("?????? at ????.??", "???? at ##.##", "?? at ??????.com"),
        ("(see {})", "[{}]"),
    ),
    (
        True,
        ("2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "2001:db8::%%%%:%%%", "fe80::%%%%"),
        (*NEUTRAL_CONTEXTS, "from ip {}"),
    ),
    (False, ("##:##:##", "#:##:##", "#:#:#"), (*NEUTRAL_CONTEXTS, "call at {}")),
    (True, CARD_FORMATS, (*NEUTRAL_CONTEXTS, "card {} 12 27", "visa: {}")),
    (True, LONG_NUMBER_FORMATS, ("card {}", "my visa is {}")),
    (False, LONG_NUMBER_FORMATS, NEUTRAL_CONTEXTS),
    (False, LONG_NUMBER_FORMATS, COMMERCE_CONTEXTS + AMOUNT_CONTEXTS),
    (True, PHONE_FORMATS, NEUTRAL_CONTEXTS + PHONE_CONTEXTS),
    (True, NUMBER_FORMATS, PHONE_CONTEXTS),
    (False, NUMBER_FORMATS, NEUTRAL_CONTEXTS + COMMERCE_CONTEXTS + AMOUNT_CONTEXTS),
    (
        False,
        ("###-###-####", "###.###.###", "###-##-####", "^^## ^^^^ ^^^^ ^^^^"),
        COMMERCE_CONTEXTS + AMOUNT_CONTEXTS,
    ),
    (True, ("###-##-####",), (*NEUTRAL_CONTEXTS, "SSN {}", "social security no. {}")),
    (
        True,
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
        (*NEUTRAL_CONTEXTS, "IBAN {}", "to account {}"),
    ),
    (
        True,
        (
            "AKIA" + "&" * 16,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
            "AKIA" + "^" * 16,
        ),
        NEUTRAL_CONTEXTS + SECRET_CONTEXTS,
    ),
    (True, (*DIGEST_FORMATS, "*" * 24, "^?????##!", "*" * 10), SECRET_CONTEXTS),
    (True, WORD_FORMATS, ("password={}", 'passwd: "{}"')),
    (False, DIGEST_FORMATS, NEUTRAL_CONTEXTS + CODE_CONTEXTS),
    (
        False,
        (
            "^" * 16,
            "^" * 18,
            "^" * 20,
            "^" * 24,
            "????-????-?????-####",
            "????_??????_???_v#",
        ),
        NEUTRAL_CONTEXTS,
    ),
    (False, WORD_FORMATS, PROSE_CONTEXTS),
    (False, IDENTIFIER_FORMATS, NEUTRAL_CONTEXTS + SETTING_CONTEXTS),
    (
        False,
        ("a::b", "%::%", "add::face", "%%::%%%", "C::e"),
        (*NEUTRAL_CONTEXTS, "call {} here"),
    ),
    (False, (*WORD_FORMATS, "######", "#.##.#-???"), SETTING_CONTEXTS),
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate `num_rows` deterministic examples, each with a `text` and its PII `spans`."""
    fields = ("is_personal", "masks", "sentences")
    schema = "array<struct<is_personal: boolean, masks: array<string>, sentences: array<string>>>"
    templates = from_json(
        lit(json.dumps([dict(zip(fields, template)) for template in TEMPLATES])), schema
    )
    alphabets = from_json(lit(json.dumps(PLACEHOLDERS)), "map<string, string>")

    def choose_by_hash(choices: Column, salt: Column) -> Column:
        return choices[pmod(xxhash64("id", salt), size(choices)).cast("int")]

    def fill_placeholder(char: Column, i: Column) -> Column:
        return choose_by_hash(
            split(coalesce(try_element_at(alphabets, char), char), ""), i
        )

    def fill_check_digit(value: Column) -> Column:
        candidates = transform(
            lit(list(DIGITS)), lambda digit: replace(value, lit("~"), digit)
        )
        return when(
            value.contains("~"), get(F.filter(candidates, passes_luhn), 0)
        ).otherwise(value)

    with_templates = spark.range(num_rows, numPartitions=1).withColumn(
        "template", choose_by_hash(templates, lit("template"))
    )
    mask, sentence = (
        choose_by_hash(col("template")[field], lit(field)) for field in fields[1:]
    )
    value = let(
        array_join(transform(split(mask, ""), fill_placeholder), ""), fill_check_digit
    )
    examples = with_templates.select(
        "template.is_personal", sentence.alias("sentence"), value.alias("value")
    )
    start = instr("sentence", "{}") - 1
    span = when(
        col("is_personal"),
        struct(start.alias("start"), (start + length("value")).alias("end")),
    )
    text = replace("sentence", lit("{}"), col("value"))
    return examples.select(
        text.alias("text"), array_compact(array(span)).alias("spans")
    )
