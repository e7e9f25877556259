"""DataFrame transforms: parsing, validation, joins, aggregates, series, audits,
catalogue, spatial and models."""
