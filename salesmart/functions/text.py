"""Text tidying for customer master data.

Unicode NFC composition runs in the JVM through ICU4J, the Unicode library Spark 4 ships for
its collations, called with the built-in ``java_method``; the rest is built-in string
expressions, so tidying never leaves the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.dates import WHITE_SPACE, strip_edges

DEFAULT_EMAIL_DOMAIN = "example.com"

# ICU4J's static NFC entry point: Normalizer.compose(text, compat=false).
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(text: Column) -> Column:
    """Unicode NFC form, so decomposed and composed accents compare equal; NULL stays NULL."""
    composed = F.java_method(F.lit(_ICU_NORMALIZER), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def tidy_name(name: Column) -> Column:
    """NFC form, surrounding white space removed, inner white-space runs made one space; case kept."""
    return F.regexp_replace(strip_edges(nfc(name)), f"{WHITE_SPACE}+", " ")


def tidy_email(email: Column) -> Column:
    """Supplied address in NFC form, trimmed and lower-cased; NULL when absent or blank."""
    # Spark would compose the text again for every mention of it.
    cleaned = F.array(F.lower(strip_edges(nfc(email))))
    return F.get(F.filter(cleaned, lambda text: text != ""), F.lit(0))


def email_from_name(name: Column, domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """Address derived from a tidy name: lower-cased, spaces turned into dots, plus the domain."""
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@" + domain))


def blank_to_null(text: Column) -> Column:
    """NULL for NULL or empty text, else the text unchanged."""
    return F.when(text != "", text)
