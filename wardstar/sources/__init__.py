"""Reading raw extracts and writing warehouse tables."""

from wardstar.sources.extracts import Extracts, read_raw

__all__ = ["Extracts", "read_raw"]
