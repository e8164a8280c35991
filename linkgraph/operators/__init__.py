"""DataFrame operators: graph cleaning, rank rounds, reports and graph audits."""
