"""Decoding of registry codes into labels, sections and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.functions.text import _col, strip_spaces


def decode_domain(c: Column | str, mapping: dict[str, str],
                  default: str | None = domains.NOT_INFORMED) -> Column:
    """Label a stripped code by exact match; anything else gets ``default``."""
    code = strip_spaces(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == F.lit(key), F.lit(label)) if out is None
               else out.when(code == F.lit(key), F.lit(label)))
    return out.otherwise(F.lit(default))


def cnae_section(code: Column | str) -> Column:
    """Section letter of an activity code from the integer value of its
    first two characters; NULL when not digits or in a gap between
    sections."""
    division = F.substring(_col(code), 1, 2)
    n = F.when(division.rlike(r"^[0-9]{1,2}$"), division.cast("int"))
    out = None
    for lo, hi, letter in domains.CNAE_SECTION_RANGES:
        cond = n.between(lo, hi)
        out = (F.when(cond, F.lit(letter)) if out is None
               else out.when(cond, F.lit(letter)))
    return out


def section_label(section: Column | str) -> Column:
    """Name of a section letter; NULL for a NULL or unknown letter."""
    return decode_domain(section, domains.CNAE_SECTION_LABELS, default=None)


def flag_equals(c: Column | str, value: str) -> Column:
    """Nullable boolean: stripped value equals ``value`` (case-sensitive);
    NULL input stays NULL."""
    return strip_spaces(c) == F.lit(value)


def requires_partners(code: Column | str) -> Column:
    """True for business legal forms other than the listed exceptions;
    never NULL."""
    c = _col(code)
    rule = (F.substring(c, 1, 1) == F.lit(domains.PARTNERS_REQUIRED_CATEGORY)) & \
        ~c.isin(*domains.PARTNERS_NOT_REQUIRED)
    return F.coalesce(rule, F.lit(False))
