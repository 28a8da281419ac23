"""Label normalisation: zones, fuels and landing-zone file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Long zone names and the short names they are stored under.  EAST, WEST,
# METRO and LAKES are the same in both forms.
ZONE_ALIASES = {
    "UPPER_VALLEY": "UVAL",
    "LOWER_VALLEY": "LVAL",
    "HIGH_PLAINS": "HPLN",
    "GULF_SHORE": "GULF",
    "NORTH_CENTRAL": "NCEN",
    "SOUTH_CENTRAL": "SCEN",
    "PIEDMONT": "PDMT",
    "DESERT": "DSRT",
}

# Column header of the reported system total (besides the market's own code).
SYSTEM_TOTAL = "TOTAL"

# The seven standard fuel types of the generation table, alphabetical.
FUEL_TYPES = ("coal", "hydro", "natural_gas", "nuclear", "other", "solar", "wind")

# Generation-report fuel labels that map one-to-one onto a standard fuel.
PRIMARY_FUEL_LABELS = {
    "coal": "coal",
    "natural gas": "natural_gas",
    "nuclear": "nuclear",
    "conventional hydroelectric": "hydro",
    "wind": "wind",
    "all solar": "solar",
}

# Generation-report fuel labels summed into 'other'.  Every label not listed
# here or above (all fuels, all utility-scale solar, small-scale solar
# photovoltaic, geothermal, hydro-electric pumped storage, ...) is ignored.
OTHER_FUEL_LABELS = (
    "petroleum liquids",
    "petroleum coke",
    "other gases",
    "biomass",
    "wood and wood-derived fuels",
    "other biomass",
    "other",
)

# Outage-report fuel labels (trimmed, lower case) and their fuel type;
# anything else is 'other'.
OUTAGE_FUEL_LABELS = {
    "natural gas": "natural_gas",
    "gas": "natural_gas",
    "coal": "coal",
    "nuclear": "nuclear",
    "wind": "wind",
    "solar": "solar",
    "hydro": "hydro",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def normalise_zone(header, market_code) -> Column:
    """Zone of a load-workbook column header.

    The header is trimmed and upper-cased; long zone names become their short
    form; ``TOTAL`` or the market's own code becomes ``TOTAL``; other headers
    (short names, nodal columns) stay as they are.
    """
    h = F.upper(F.trim(_col(header)))
    code = F.upper(F.trim(_col(market_code)))
    return (
        F.when((h == F.lit(SYSTEM_TOTAL)) | (h == code), F.lit(SYSTEM_TOTAL))
        .otherwise(F.coalesce(_lookup(ZONE_ALIASES, h), h))
    )


def generation_fuel_type(label) -> Column:
    """Standard fuel of a (trimmed, lower-case) generation-report label, or NULL."""
    lab = _col(label)
    return F.coalesce(
        _lookup(PRIMARY_FUEL_LABELS, lab),
        F.when(lab.isin(*OTHER_FUEL_LABELS), F.lit("other")),
    )


def outage_fuel_type(label) -> Column:
    lab = F.lower(F.trim(_col(label)))
    return F.coalesce(_lookup(OUTAGE_FUEL_LABELS, lab), F.lit("other"))


def file_name(path) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def file_name_year(path) -> Column:
    """First run of four digits in the file name as INT, NULL when none."""
    return F.regexp_extract(file_name(path), r"[0-9]{4}", 0).try_cast("int")


def workbook_of(source_file) -> Column:
    """Workbook path of a delivery: a '_rev<digits>' right before the
    extension is removed, so revised deliveries share their workbook."""
    path = _col(source_file)
    return F.when(F.contains(path, F.lit("_rev")), F.regexp_replace(path, r"_rev[0-9]+(\.[^./]*)$", "$1")).otherwise(path)


def folder_value(path, name: str) -> Column:
    """The value of a ``name=value`` folder in the ``file_path`` of a file's metadata, NULL when it has none.

    Spark escapes a value when it writes the folder, and the path once more.
    """
    value = F.regexp_extract(_col(path), f"/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)
