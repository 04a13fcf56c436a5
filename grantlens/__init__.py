"""grantlens: access reviews as Spark jobs.

From four tables (employees, applications, entitlements and access assignments) it
finds former staff who still hold access, dormant grants, privileges kept after a
department move and applications nobody active uses; proposes a baseline business
role per department; validates the inputs; and publishes the review as datasets.
"""

from grantlens.model import AccessTables
from grantlens.sources.tables import load_tables

__all__ = ["AccessTables", "load_tables"]
