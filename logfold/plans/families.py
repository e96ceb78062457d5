"""The four log families, each with its file format and supported views."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from logfold.plans import cloudtrail, firewall, vpc, waf
from logfold.plans.views import View
from logfold.sources import formats
from logfold.sources.formats import JsonDocuments, JsonLines, LogFormat


@dataclass(frozen=True)
class Family:
    """A log type and its views. The first view is the five-minute rollup used by its dashboard."""

    name: str
    log_format: LogFormat
    views: Mapping[str, View]

    @property
    def main_view(self) -> str:
        return next(iter(self.views))

    def view(self, name: str | None = None) -> View:
        """Return the view called ``name``, defaulting to the main view."""
        name = name or self.main_view
        if name not in self.views:
            raise ValueError(
                f"{self.name} has no view {name!r}, only {', '.join(self.views)}"
            )
        return self.views[name]

    def line_by_line(self) -> Self:
        """Return this family configured for line-delimited files, which Spark can split across tasks."""
        if isinstance(self.log_format, JsonDocuments):
            return replace(self, log_format=JsonLines(self.log_format.schema))
        return self


VPC = Family(
    "vpc",
    formats.VPC_TEXT,
    {
        "rollup_nullable": vpc.ROLLUP_NULLABLE,
        "rollup": vpc.ROLLUP,
        "rollup_mib": vpc.ROLLUP_MIB,
        "rollup_port": vpc.ROLLUP_PORT,
        "rollup_minute": vpc.ROLLUP_MINUTE,
        "detail": vpc.DETAIL,
        "detail_protocol": vpc.DETAIL_PROTOCOL,
        "detail_extended": vpc.DETAIL_EXTENDED,
    },
)
CLOUDTRAIL = Family(
    "cloudtrail",
    formats.CLOUDTRAIL_FULL,
    {
        "rollup_nullable": cloudtrail.ROLLUP_NULLABLE,
        "rollup": cloudtrail.ROLLUP,
        "rollup_compact": cloudtrail.ROLLUP_COMPACT,
        "rollup_read_write": cloudtrail.ROLLUP_READ_WRITE,
        "detail": cloudtrail.DETAIL,
        "detail_wide": cloudtrail.DETAIL_WIDE,
    },
)
WAF = Family(
    "waf",
    formats.WAF_LINES,
    {
        "rollup_nullable": waf.ROLLUP_NULLABLE,
        "rollup": waf.ROLLUP,
        "rollup_distinct": waf.ROLLUP_DISTINCT,
        "rollup_deduped": waf.ROLLUP_DEDUPED,
        "detail": waf.DETAIL,
    },
)
FIREWALL = Family(
    "firewall",
    formats.FIREWALL_DOCUMENTS,
    {"rollup": firewall.ROLLUP, "detail": firewall.DETAIL},
)

FAMILIES = {family.name: family for family in (VPC, CLOUDTRAIL, WAF, FIREWALL)}
