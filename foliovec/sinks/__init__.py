"""Writers for plain files and external vector stores."""
