"""The sales job stage by stage, the end-to-end job, audits and reports."""
