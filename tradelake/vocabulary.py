"""Labels and codes shared by the four sources."""

from datetime import date

# Trade flow labels used in customs data.
EXPORT = "export"
IMPORT = "import"

# The equivalent flow labels used in port reports.
PORT_EXPORT = "Exportação"
PORT_IMPORT = "Importação"

# Portuguese month abbreviations, January to December, as used in file names, links and captions.
MONTH_ABBREVIATIONS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

# The 26 Brazilian states and the Federal District.
STATE_CODES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)

# The earliest month of history stored in the lake.
MIN_HISTORY_DATE = date(2019, 1, 1)
