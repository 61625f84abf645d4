"""Writers that publish committed versions: tables, CSV exports, quarantine, text files."""
