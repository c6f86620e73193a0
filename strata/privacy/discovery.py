"""Detection and redaction of PII in string columns, including PII embedded in free text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

# Match a formatted CPF (tax ID) or phone number, either one as bare digits, or an email address.
PII_PATTERNS = {
    "cpf": r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}",
    "phone": r"\([0-9]{2}\) [0-9]{5}-[0-9]{4}",
    "bare_number": r"(?<![0-9])[0-9]{11}(?![0-9])",
    "email": r"[A-Za-z0-9]@[A-Za-z0-9-]++\.[A-Za-z]{2}",
}

# Match a full email address. Anchoring to the start of a word keeps the search linear.
_FULL_EMAIL_PATTERN = (
    r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++"
)

# Match common free-text mobile and landline formats, with optional country and area codes.
_BROAD_PHONE_PATTERN = (
    r"(?<![0-9])(?:(?:\+55[ -]?[0-9]{2}|(?:\+?55 ?)?\(0?[0-9]{2}\))[ -]?9?[ .]?[0-9]{4}[ .-]?"
    r"|[0-9]{2}[ -]9?[0-9]{4}[ -]|9[0-9]{4}-)[0-9]{4}(?![0-9])"
)


def find_personal_data(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    patterns: Mapping[str, str] = PII_PATTERNS,
) -> DataFrame:
    """Count the values matching each PII ``kind`` per column (default: all string columns)."""
    columns = columns or [
        name for name, data_type in df.dtypes if data_type == "string"
    ]
    findings = [
        struct(
            lit(name).alias("column_name"),
            lit(pii_type).alias("kind"),
            count(name).alias("n_values"),
            count(when(col(name).rlike(pattern), 1)).alias("n_hits"),
        )
        for name in columns
        for pii_type, pattern in patterns.items()
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def redact(text: Column) -> Column:
    """Replace each PII match in free text with a placeholder for its type, e.g. "call [phone]"."""
    non_email_patterns = {
        pii_type: pattern
        for pii_type, pattern in PII_PATTERNS.items()
        if pii_type != "email"
    }
    non_email_patterns["phone"] += f"|{_BROAD_PHONE_PATTERN}"
    for pii_type, pattern in {
        "email": _FULL_EMAIL_PATTERN,
        **non_email_patterns,
    }.items():
        text = regexp_replace(text, pattern, f"[{pii_type}]")
    return text
