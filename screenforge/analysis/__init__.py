"""Statistics on drug response and omics features."""
