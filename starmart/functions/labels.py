"""Portuguese dimension labels and date dimension columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.cells import trim_whitespace

# Placeholders for a missing name or place, and for a missing country.
NOT_INFORMED = "Não Informado"
NOT_FOUND = "Não Encontrado"

# Maps each canonical gender label to its accepted uppercase aliases.
GENDERS = {"Masculino": ("M", "MASCULINO"), "Feminino": ("F", "FEMININO")}

# Weekday names starting on Monday, and month names starting in January.
WEEKDAYS = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
MONTHS = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def gender_label(column: str) -> Column:
    """Normalize to ``Masculino`` or ``Feminino``, ignoring case. Unknown values return null."""
    normalized = F.upper(trim_whitespace(column))
    return F.coalesce(
        *(
            F.when(normalized.isin(*aliases), label)
            for label, aliases in GENDERS.items()
        )
    )


def place_label(column: str, default: str, *, blank_is_missing: bool = False) -> Column:
    """Return the trimmed place name, or ``default`` if it is null or, optionally, blank."""
    place = (
        F.nullif(trim_whitespace(column), F.lit(""))
        if blank_is_missing
        else trim_whitespace(column)
    )
    return F.coalesce(place, F.lit(default))


def store_label(store_id: str, city: str) -> Column:
    """Build a store's display name, such as ``Loja 12 - Recife``."""
    return F.concat(F.lit("Loja "), F.col(store_id).cast("string"), F.lit(" - "), city)


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Derive the date key, date parts and labels from ``date_col``; all null for a null date."""
    month = F.month(date_col)
    quarter = F.quarter(date_col)
    return {
        "sk_tempo": date_key(date_col),
        "ano": F.year(date_col),
        "mes": month,
        "dia": F.dayofmonth(date_col),
        "trimestre": quarter,
        "nome_dia_semana": F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col)),
        "nome_mes": F.get(F.lit(list(MONTHS)), month - 1),
        "semestre": F.concat(F.ceil(month / 6).cast("string"), F.lit("º Semestre")),
        "nome_trimestre": F.concat(quarter.cast("string"), F.lit("º Trimestre")),
    }


def age_in_years(birth_date: str, as_of: str) -> Column:
    """Return age at ``as_of``, null before birth. Feb 29 birthdays use Mar 1 in non-leap years."""
    key_diff = date_key(as_of) - date_key(birth_date)
    return F.when(key_diff >= 0, F.floor(key_diff / 10000).cast("int"))
