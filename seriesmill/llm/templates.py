"""Normalize text into a template of lowercase words, with typed placeholders for numbers, units and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    when,
    zip_with,
)

from seriesmill.operators.rows import with_columns_no_pushdown

NUMBER, UNIT, NAME = SLOTS = ("<number>", "<unit>", "<name>")

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time and currency. Plurals with a trailing "s" also match.
UNIT_WORDS = """millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne millilitre milliliter litre liter pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree""".split()
UNIT_SYMBOLS = "mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml l sec min hr yen percent % $ € £ ¥".split()
# Common sentence-initial English words, which are capitalized but are not names.
SENTENCE_OPENERS = """a after all also an and any are as assume at before both but by calculate can choose compute
    consider determine did do does during each evaluate every explain find for from given he her his how if in
    is it its let my no now of on our please select she simplify since so solve some suppose that the their then
    there these they this those to was we were what when where which while who why will with write you your""".split()

# A token is a word, a single CJK character, a number, or a percent or currency sign adjacent to a number.
_CJK_RANGE = r"\u3040-\u9fff"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]++|[{_CJK_RANGE}]"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥](?:(?=[0-9])|(?<=[0-9].))"
)


def with_words(df: DataFrame) -> DataFrame:
    """Replace `text` with its original-case `tokens` and lowercase `words`, dropping rows with no tokens."""
    tokenized = with_columns_no_pushdown(
        df, tokens=regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return with_columns_no_pushdown(
        tokenized.filter(size("tokens") > 0),
        words=split(lower(array_join("tokens", " ")), " "),
    )


def template(tokens: Column, words: Column) -> Column:
    """Map each token to its placeholder or lowercase word. Names start with an uppercase then a lowercase letter."""
    units = [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS), *UNIT_SYMBOLS]

    def normalize_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(SENTENCE_OPENERS)
        )
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        return (
            when(is_number, NUMBER)
            .when(word.isin(units), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return zip_with(tokens, words, normalize_token)
