"""The enriched catalog maintained from streams of slice rows."""

from menagerie.streaming.refresh import land_slice_streams, streaming_catalog_refresh

__all__ = ["land_slice_streams", "streaming_catalog_refresh"]
