"""Multi-stage jobs: the batch refresh, report reconciliation and incremental stores."""
