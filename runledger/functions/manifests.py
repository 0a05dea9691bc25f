"""Setup-script (manifest) text built from package lists, as column expressions.

In order: the header (a preamble script, else ``DEFAULT_HEADER``); one
``sudo yum -y install`` line for system packages, if any; the fixed pip
install command; one ``name==version \\`` line per pinned package; one
``name \\`` line per unpinned package. Nothing is sorted, deduplicated or
case-folded, so order changes the text and its key. Null names or versions
print as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default header of a setup script.
DEFAULT_HEADER = "#!/bin/bash\nset -e\nset -x\n"
# The fixed pip command every setup script runs, with its two base packages.
PIP_BLOCK = "\nsudo pip-3.6 install -U \\\nawscli \\\nboto3 \\"
# Folder and suffix of stored setup scripts.
MANIFEST_PREFIX = "bootstrap_scripts/"
MANIFEST_SUFFIX = ".sh"


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def manifest_text(header: Column, system: Column, pinned: Column, unpinned: Column) -> Column:
    """The setup-script text; ``header`` null means the default header."""
    yum = F.when(F.coalesce(F.size(system), F.lit(0)) > 0,
                 F.concat(F.lit("\nsudo yum -y install "), F.array_join(F.transform(system, _s), " "),
                          F.lit("\n"))).otherwise(F.lit(""))
    pins = F.coalesce(F.array_join(F.transform(
        pinned, lambda p: F.concat(F.lit("\n"), _s(p["name"]), F.lit("=="), _s(p["version"]), F.lit(" \\"))), ""),
        F.lit(""))
    loose = F.coalesce(F.array_join(F.transform(unpinned, lambda n: F.concat(F.lit("\n"), _s(n), F.lit(" \\"))), ""),
                       F.lit(""))
    return F.concat(F.coalesce(header, F.lit(DEFAULT_HEADER)), yum, F.lit(PIP_BLOCK), pins, loose)


def content_key(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """``prefix`` + lower-case hex SHA-1 of the UTF-8 bytes + ``suffix``."""
    return F.concat(F.lit(prefix), F.sha1(text), F.lit(suffix))
