"""The analytic views: row-level base, dashboard views, weekly routine sheets."""
