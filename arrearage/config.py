"""Run parameters and business constants."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_CLIENT_ID = 516
DEFAULT_AS_OF = dt.date(2026, 4, 30)

# Case attribute type that carries the live days-past-due figure.
LIVE_DPD_ATTRIBUTE = 560

# Labels that introduce the title code in a description, in order of preference.
TITLE_CODE_LABELS = ("NN:", "Titulo:")

# Ageing bands of the receivables report, ends inclusive:
# (letter, first day past due, last day past due, percent printed in the label).
AGEING_BANDS = (
    ("A", 1, 30, 6),
    ("B", 31, 60, 11),
    ("C", 61, 90, 13),
    ("D", 91, 120, 15),
    ("E", 121, 180, 18),
    ("F", 181, 240, 20),
    ("G", 241, 270, 21),
    ("H", 271, 300, 22),
    ("I", 301, 330, 24),
    ("J", 331, 360, 28),
    ("K", 361, 540, 30),
    ("L", 541, 720, 35),
    ("M", 721, 1440, 40),
    ("N", 1441, 1800, 40),
    ("O", 1801, 99999, 40),
)

# Payment status labels, in the order the rules are tried.
STATUS_PAID = "PAGO TOTAL"
STATUS_PARTIAL = "PAGO PARCIAL"
STATUS_OPEN = "EM ABERTO"

# Tax id kinds: a person's id has 11 digits, a company's 14.
DOC_PERSON = "CPF"
DOC_COMPANY = "CNPJ"

TOTAL_LABEL = "TOTAL"

# Display headers of the summary output.
SUMMARY_HEADERS = (
    "FASE",
    "QTD INVOICES",
    "VALOR PAGO TOTAL (R$)",
    "TAXA COMISSÃO",
    "VALOR COMISSÃO (R$)",
)


def band_label(letter: str, first: int, last: int, percent: int) -> str:
    """Label of one ageing band, for example ``'B - 31 A 60 | 11%'``."""
    return f"{letter} - {first} A {last} | {percent}%"


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month_start(day: dt.date) -> dt.date:
    first = month_start(day)
    return (first.replace(year=first.year + 1, month=1)
            if first.month == 12 else first.replace(month=first.month + 1))


def month_ends(year: int, months: tuple[int, ...]) -> tuple[dt.date, ...]:
    """Last day of each given month of ``year``."""
    return tuple(next_month_start(dt.date(year, m, 1)) - dt.timedelta(days=1) for m in months)


# Default run dates of multi-month jobs: the ends of January to April 2026.
DEFAULT_MONTH_ENDS = month_ends(2026, (1, 2, 3, 4))


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run.

    ``client_id`` of ``None`` runs every client at once; each case then keeps its own
    client's promises and rate bands.  ``as_of`` replaces the server clock: it dates
    the ageing, picks the payment month and the valid rate bands, and stamps the fact.
    """

    client_id: int | None = DEFAULT_CLIENT_ID
    as_of: dt.date = DEFAULT_AS_OF
    live_dpd_attribute: int = LIVE_DPD_ATTRIBUTE
    title_code_labels: tuple[str, ...] = TITLE_CODE_LABELS
    ageing_bands: tuple[tuple[str, int, int, int], ...] = field(default=AGEING_BANDS)

    @property
    def month_start(self) -> dt.date:
        return month_start(self.as_of)

    @property
    def next_month_start(self) -> dt.date:
        return next_month_start(self.as_of)

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return RunConfig(self.client_id, as_of, self.live_dpd_attribute,
                         self.title_code_labels, self.ageing_bands)

    def with_client(self, client_id: int | None) -> "RunConfig":
        return RunConfig(client_id, self.as_of, self.live_dpd_attribute,
                         self.title_code_labels, self.ageing_bands)
