"""DataFrame operators: cleaning, the account-day panel, per-date metrics, cohorts, reports and audits."""
