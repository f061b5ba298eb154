"""Data sources: declared schemas, stored tables, the ad-click topic and typed views of the action and ad logs."""
