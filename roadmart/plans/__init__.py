"""The road-traffic mart: dimension and fact builders, reports and audits."""
