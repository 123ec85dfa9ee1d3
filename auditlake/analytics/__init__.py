"""Analytics on findings, audits, auditors and risks that supplement the two gold reports."""
