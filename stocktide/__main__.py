from stocktide.cli import main

raise SystemExit(main())
