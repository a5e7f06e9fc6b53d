"""DataFrame operators: decoding, lateness, daily metrics, numbering and audits."""
